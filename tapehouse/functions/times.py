"""Timezone-naive date and timestamp expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def time_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time of ``timestamp`` as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
