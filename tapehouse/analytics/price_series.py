"""Shared views of the price table used by the analytics modules.

A symbol has at most one bar per date, so its windows and arrays are bounded by the calendar length
and work is evenly distributed regardless of the number of symbols.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapehouse.functions.money import percent_change
from tapehouse.operators.calendar import date_array
from tapehouse.operators.skew import skew_join
from tapehouse.sources.schemas import BAR_KEY


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("price_date")


def get_valid_closes(prices: DataFrame) -> DataFrame:
    """Return the positive closing prices, which are the only ones valid for valuation."""
    return prices.filter("close_price > 0").select(*BAR_KEY, "close_price")


def get_latest_closes(prices: DataFrame) -> DataFrame:
    """Return each symbol's latest positive close and its date."""
    return (
        get_valid_closes(prices)
        .groupBy("symbol")
        .agg(
            F.max("price_date").alias("price_date"),
            F.max_by("close_price", "price_date").alias("close_price"),
        )
    )


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute the open-to-close ``return_pct`` for each bar where both prices are positive."""
    return prices.filter("open_price > 0 AND close_price > 0").select(
        *BAR_KEY,
        "close_price",
        percent_change("open_price", "close_price").alias("return_pct")
    )


def collect_series(value: Column) -> Column:
    """Aggregate one symbol's non-null values into an array of ``(price_date, value)``."""
    entry = F.struct("price_date", value.cast("double").alias("value"))
    return F.collect_list(F.when(value.isNotNull(), entry))


def align_to_calendar(
    series: Column, calendar: Sequence[date], gap: float = 0.0
) -> Column:
    """Align ``collect_series`` values to the calendar, filling missing dates with ``gap``."""
    fill_entries = F.transform(
        F.array_except(date_array(calendar), series["price_date"]),
        lambda day: F.struct(day.alias("price_date"), F.lit(gap).alias("value")),
    )
    return F.sort_array(F.concat(series, fill_entries))["value"]


def with_market_context(
    events: DataFrame, time_column: str, prices: DataFrame
) -> DataFrame:
    """Enrich orders or trades with market prices. The first column of ``events`` must be its key.

    ``prior_date`` and ``prior_close`` are the symbol's last positive close before the event date,
    with no lookback limit; ``day_low`` and ``day_high`` are the price range on the event date.

    The as-of lookup runs once per symbol and date, using a window over the union of event keys and
    bars. The result is equi-joined back, so a hot symbol's events are never sorted in one task.
    """
    dated_events = events.withColumn("price_date", F.col(time_column).cast("date"))
    lookup_keys = dated_events.select(*BAR_KEY, F.lit(True).alias("asked"))
    bars = prices.select(*BAR_KEY, "low_price", "high_price", "close_price")
    timeline = (
        lookup_keys.unionByName(bars, allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(
            F.bool_or("asked").alias("asked"),
            F.min("low_price").alias("day_low"),
            F.max("high_price").alias("day_high"),
            F.max("close_price").alias("close_price"),
        )
    )
    prior_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    has_valid_close = F.col("close_price") > 0

    def at_prior_close(column: str) -> Column:
        return F.last(F.when(has_valid_close, F.col(column)), ignorenulls=True).over(
            prior_window
        )

    context = timeline.withColumns(
        {
            "prior_date": at_prior_close("price_date"),
            "prior_close": at_prior_close("close_price"),
        }
    )
    context = context.filter("asked").drop("asked", "close_price")
    joined = skew_join(
        dated_events, context, BAR_KEY, "left", spread_by=events.columns[0]
    )
    return joined.drop("price_date")
