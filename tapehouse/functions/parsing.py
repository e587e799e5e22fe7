"""Strict conversion of text to typed values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?\d+"
_NUMBER = _INTEGER + r"(?:\.\d*)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = _DATE + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?"

# The only accepted format for each type.
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": _NUMBER,
    "double": _NUMBER,
    "date": _DATE,
    "timestamp_ntz": _TIME,
}


def parse_text(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed, invalid or out of range.

    A plain cast would also accept exponents, "NaN", partial dates and time zone offsets, which
    indicate corrupt data in a feed.
    """
    return F.when(matches_type_patterns([(text, data_type)]), text.try_cast(data_type))


def matches_type_patterns(fields: Sequence[tuple[Column, str]]) -> Column:
    """Check all fields against their type patterns in one regex match; null if any is null."""
    pattern = ";".join(
        _TYPE_PATTERNS[data_type.partition("(")[0]] for _, data_type in fields
    )
    parts = [part for text, _ in fields for part in (F.lit(";"), text)]
    return F.concat(*parts[1:]).rlike(rf"\A{pattern}\z")
