"""Helpers for building large literals efficiently and avoiding re-evaluation of expensive expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | tuple | dict, ddl: str) -> Column:
    """Convert a list or dictionary to a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def eval_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and projections don't re-evaluate it.

    The optimizer inlines a regular column's expression into the filters that reference it, but it cannot
    inline through a generator.
    """
    return F.explode(F.array(expr))


def expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into one column per field, evaluating it only once as in ``eval_once``."""
    return F.inline(F.array(struct_col))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for use inside the lambdas of ``body``."""
    return F.get(F.transform(F.array(value), body), 0)
