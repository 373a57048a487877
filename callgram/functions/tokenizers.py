"""Tokenizers split a lowercase sequence into an array of calls. Models store their tokenizer as a JSON string.

Python code is never serialized. A ``SqlTokenizer`` is stored as its SQL, and a function as its import path.
"""

import json
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from callgram.errors import TokenizerError
from callgram.functions import text
from callgram.functions.fingerprints import expression_fingerprint

Tokenizer = Callable[[Column], Column]

# Fingerprints of earlier implementations with identical output, so that models saved with them still load.
_EQUIVALENT_FINGERPRINTS = {
    f"{__name__}:split_base_calls": "7b29b5cd981e108437096949657d62411afed4683e6a8e1f17e4e31eb33f0c0b"
}


@dataclass(frozen=True)
class SqlTokenizer:
    """A tokenizer defined by a Spark SQL expression over ``api``. It can be deserialized without the caller's code."""

    sql: str

    def __call__(self, api: Column) -> Column:
        return F.get(
            F.call_function("transform", F.array(api), F.expr(f"api -> {self.sql}")), 0
        )


def split_base_calls(api: Column) -> Column:
    """Split into trimmed calls, remove the variant suffix (``ex``, ``a`` or ``w``) and drop empty calls."""

    def stem(call: Column) -> Column:
        return F.regexp_replace(text.strip(call), r"(?:ex|a|w)\z", "")

    def stem_ascii(call: Column) -> Column:
        """Stem a call that contains only visible ASCII characters. Several times faster than ``stem``."""
        ends_with_ex, ends_with_a, ends_with_w = (
            call.endswith(suffix) for suffix in ("ex", "a", "w")
        )
        without_last, without_last_two = (
            F.substring(call, 1, F.octet_length(call) - n) for n in (1, 2)
        )
        return (
            F.when(ends_with_a | ends_with_w, without_last)
            .when(ends_with_ex, without_last_two)
            .otherwise(call)
        )

    calls = text.split_calls(api)
    stems = F.when(F.rlike(api, F.lit(r"\A[!-~]*+\z")), F.transform(calls, stem_ascii))
    return F.array_remove(stems.otherwise(F.transform(calls, stem)), "")


def serialize_tokenizer(tokenizer: Tokenizer) -> str | None:
    """Serialize a tokenizer to JSON, or return ``None`` for the default tokenizer."""
    if tokenizer is text.split_calls:
        return None
    if isinstance(tokenizer, SqlTokenizer):
        return json.dumps({"sql": tokenizer.sql})
    import_path = (
        f"{tokenizer.__module__}:{getattr(tokenizer, '__qualname__', '<object>')}"
    )
    return json.dumps(
        {
            "function": import_path,
            "fingerprint": expression_fingerprint(tokenizer(F.col("api"))),
        }
    )


def deserialize_tokenizer(serialized: str | None) -> Tokenizer:
    """Load the output of ``serialize_tokenizer``. A function must be importable and build the same expression."""
    if serialized is None:
        return text.split_calls
    spec = json.loads(serialized)
    if "sql" in spec:
        return SqlTokenizer(spec["sql"])
    try:
        tokenizer = pkgutil.resolve_name(spec["function"])
    except (AttributeError, ImportError, ValueError) as error:
        hint = "Only a SqlTokenizer, or a function at the top of a module, can be restored."
        raise TokenizerError(
            f"The tokenizer '{spec['function']}' cannot be imported. {hint}"
        ) from error
    valid_fingerprints = expression_fingerprint(
        tokenizer(F.col("api"))
    ), _EQUIVALENT_FINGERPRINTS.get(spec["function"])
    if spec["fingerprint"] not in valid_fingerprints:
        raise TokenizerError(
            f"The tokenizer '{spec['function']}' has changed since the model was fitted with it."
        )
    return tokenizer
