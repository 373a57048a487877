"""Fingerprints: content hashes that identify the inputs a stored result was computed from."""

import hashlib
import json
import re
import uuid

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*parts: object) -> str:
    """Return the SHA-256 hash of the given NumPy arrays and JSON-serializable values."""
    digest = hashlib.sha256()
    for part in parts:
        if isinstance(part, np.ndarray):
            digest.update(
                json.dumps([part.dtype.str, part.shape]).encode() + part.tobytes()
            )
        else:
            digest.update(json.dumps([part]).encode())
    return digest.hexdigest()


def unique_fingerprint() -> str:
    """Return a random fingerprint for unknown content, so that it never matches another."""
    return uuid.uuid4().hex


def expression_fingerprint(expr: Column) -> str:
    """Return a stable hash of an expression, ignoring the numeric suffixes Spark generates for lambda variables."""
    return fingerprint(re.sub(r"\b([xyz])_\d+\b", r"\1", str(expr)))


def row_fingerprint(*columns: Column | str) -> Column:
    """Return the SHA-256 hash of the given columns for each row. Null hashes differently from any other value."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def aggregate_fingerprint(*columns: Column | str) -> Column:
    """Aggregate rows into a hash that is independent of order and partitioning. Duplicate rows affect the result."""
    hash_sum = F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(28, 0)"))
    return F.sha2(F.concat_ws(" ", F.count("*"), hash_sum), 256)
