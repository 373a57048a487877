"""Strict parsing of JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callgram.functions.expressions import let


def parse_document(content: Column | str, ddl: str) -> Column:
    """Parse a JSON object with schema ``ddl``, returning null unless ``content`` is exactly one complete document.

    Fields of the wrong type become null. Spark's parser ignores trailing content after the first value, so the
    input is wrapped in an object with a final sentinel field that is only parsed if there is no trailing content.
    """
    wrapped = F.concat(F.lit('{"document":'), content, F.lit(',"closed":true}'))
    parsed = F.from_json(
        wrapped,
        f"document STRUCT<{ddl}>, closed BOOLEAN",
        {"allowSingleQuotes": "false"},
    )
    return let(parsed, lambda wrapper: F.when(wrapper["closed"], wrapper["document"]))
