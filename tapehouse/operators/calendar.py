"""Utilities for the market calendar, the set of dates on which any symbol has a bar.

The calendar grows by about 250 rows a year regardless of the number of symbols. This bound makes it
safe to collect the calendar, broadcast any table with one row per date, and process a symbol's bars
(at most one per date) in a single window partition or array.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def market_calendar(prices: DataFrame) -> list[date]:
    """Return the distinct trading dates in ascending order."""
    return sorted(
        row.price_date for row in prices.select("price_date").distinct().collect()
    )


def month_ends(calendar: Iterable[date]) -> list[date]:
    """Return the last date of each month in ``calendar``, which must be sorted."""
    return list({(day.year, day.month): day for day in calendar}.values())


def date_array(days: Iterable[date]) -> Column:
    """Build a constant date array from one string literal, keeping large arrays cheap to plan."""
    dates_csv = ",".join(day.isoformat() for day in days)
    return (F.split(F.lit(dates_csv), ",") if dates_csv else F.array()).cast(
        "array<date>"
    )


def join_by_date(
    df: DataFrame, date_lookup: DataFrame, date_column: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a one-row-per-date lookup; date cardinality is too low to shuffle evenly."""
    return df.join(F.broadcast(date_lookup), date_column, how)
