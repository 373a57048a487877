"""Column expressions for call sequences (comma-separated call names)."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Symbol prefixes used by the Microsoft and Itanium C++ name mangling schemes.
MANGLED_PREFIXES = ("?", "_Z")

# Slovak class names for reports; the other classes are spelled the same in English and Slovak.
DISPLAY_NAMES = {
    "adware": "advér",
    "spyware": "spajvér",
    "virus": "vírus",
    "worm": "červ",
}


def strip(value: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(value, F.lit(WHITE_SPACE))


def has_content(value: Column | str) -> Column:
    """Return true unless the string is null, empty or only whitespace."""
    return F.coalesce(F.ltrim(value, F.lit(WHITE_SPACE)) != "", F.lit(False))


def split_calls(api: Column | str) -> Column:
    """Split a sequence into calls, preserving whitespace and empty calls."""
    return F.split(api, ",")


def call_count(api: Column | str) -> Column:
    """Return the length of ``split_calls(api)`` without building the array."""
    return F.octet_length(api) - F.octet_length(F.replace(api, F.lit(","))) + 1


def trace_to_sequence(line: Column | str) -> Column:
    """Convert a space-separated trace line to a sequence. Consecutive spaces produce empty calls."""
    return F.replace(strip(line), F.lit(" "), F.lit(","))


def prefix_pattern(prefixes: Sequence[str]) -> str:
    """Build a regex that matches any of the literal prefixes. It never matches if ``prefixes`` is empty."""
    return f"(?:{'|'.join(map(re.escape, prefixes))})" if prefixes else "(?!)"


def truncate_label(value: Column, width: int = 50) -> Column:
    """Truncate a label to ``width`` code points for display, appending an ellipsis if it was shortened."""
    return F.when(
        F.length(value) > width, F.concat(F.substring(value, 1, width), F.lit("…"))
    ).otherwise(value)


def display_name(name: Column | str) -> Column:
    """Return the display name used for a class in reports."""
    name_map = F.create_map(
        *(F.lit(word) for pair in DISPLAY_NAMES.items() for word in pair)
    )
    return F.coalesce(F.try_element_at(name_map, name), name)
