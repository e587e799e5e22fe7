"""Technical indicators computed over each symbol's price history."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.analytics.price_series import (
    get_valid_closes,
    collect_series,
    symbol_date_window,
)
from tapehouse.functions.kernels import exponential_moving_average
from tapehouse.functions.money import to_cents, percent_change
from tapehouse.sources.schemas import BAR_KEY

MACD_FAST_SPAN = 12
MACD_SLOW_SPAN = 26
MACD_SIGNAL_SPAN = 9

_MACD_SCHEMA = "symbol string, price_date date, ema_12 double, ema_26 double, macd double, macd_signal double"


def compute_rolling_indicators(prices: DataFrame) -> DataFrame:
    """Compute percent change, 20- and 50-bar means, 20-bar stddev and a new-high flag per close.

    Windows are measured in bars, not days, and return null until they are full.
    """
    window = symbol_date_window()

    def require_min_periods(min_periods: int, metric: Column) -> Column:
        return F.when(F.col("bar_no") >= min_periods, metric)

    def moving_average(periods: int) -> Column:
        # Subtracting running totals is exact in integer cents and avoids rescanning the window.
        total = F.col("cents_so_far") - F.lag("cents_so_far", periods, 0).over(window)
        return require_min_periods(periods, total / (100 * periods))

    stddev = F.stddev_samp("cents").over(window.rowsBetween(-19, 0)) / 100
    prior_high = F.max("cents").over(window.rowsBetween(-49, -1))
    window_columns = {
        "bar_no": F.row_number().over(window),
        "previous_close": F.lag("close_price").over(window),
        "cents_so_far": F.sum("cents").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return (
        get_valid_closes(prices)
        .withColumn("cents", to_cents("close_price"))
        .withColumns(window_columns)
        .select(
            *BAR_KEY,
            "close_price",
            percent_change("previous_close", "close_price").alias("close_change_pct"),
            moving_average(20).alias("mean_20"),
            moving_average(50).alias("mean_50"),
            require_min_periods(20, stddev).alias("stddev_20"),
            require_min_periods(50, F.col("cents") > prior_high).alias("new_high_50"),
        )
    )


def resample_bars(
    prices: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample each symbol's bars by 'week', 'month', 'quarter' or 'year'.

    Weeks start on Monday. Nulls are ignored.
    """

    def build_period_struct(period: str) -> Column:
        start = F.trunc("price_date", period)
        return F.struct(F.lit(period).alias("period"), start.alias("period_start"))

    def date_if_not_null(price_column: str) -> Column:
        return F.when(F.isnotnull(price_column), F.col("price_date"))

    return (
        prices.select("*", F.inline(F.array(*map(build_period_struct, periods))))
        .groupBy("symbol", "period", "period_start")
        .agg(
            F.min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", date_if_not_null("close_price")).alias(
                "close_price"
            ),
            F.sum("volume").alias("volume"),
            F.count("*").alias("trading_days"),
        )
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    running_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    close = F.col("close_price")
    day = F.col("price_date")
    # With 21 decimal places, distinct ratios of ten-digit prices never compare as equal.
    ratio_to_peak = close.cast("decimal(18,10)") / F.col("peak")
    trough = F.min(F.struct(ratio_to_peak, day, close, "peak")).over(full_window)
    day_at_peak = F.when(close >= F.col("trough.peak"), day)
    drawdowns = (
        get_valid_closes(prices)
        .withColumn("peak", F.max(close).over(running_window))
        .withColumn("trough", trough)
        .groupBy("symbol")
        .agg(
            F.max("trough.peak").alias("peak"),
            F.max("trough.close_price").alias("bottom"),
            F.min(day_at_peak).alias("peak_date"),
            F.max("trough.price_date").alias("trough_date"),
            F.min(F.when(day > F.col("trough.price_date"), day_at_peak)).alias(
                "recovery_date"
            ),
        )
    )
    has_drawdown = F.col("bottom") < F.col("peak")
    date_columns = ("peak_date", "trough_date", "recovery_date")
    return drawdowns.select(
        "symbol",
        (-percent_change("peak", "bottom")).alias("max_drawdown_pct"),
        *(F.when(has_drawdown, F.col(name)).alias(name) for name in date_columns),
    )


def compute_macd(prices: DataFrame) -> DataFrame:
    """Compute the fast and slow EMAs, MACD line and signal line for each close.

    An EMA is recursive and cannot be expressed as a window function, so each symbol's closes are
    passed to NumPy as a single array.
    """

    def compute_macd_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            histories = batch["history"]
            bars = histories.flatten()
            lengths = histories.value_lengths().to_numpy()
            close = bars.field("value").to_numpy()
            fast = exponential_moving_average(close, lengths, MACD_FAST_SPAN)
            slow = exponential_moving_average(close, lengths, MACD_SLOW_SPAN)
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].take(histories.value_parent_indices()),
                    "price_date": bars.field("price_date"),
                    "ema_12": fast,
                    "ema_26": slow,
                    "macd": fast - slow,
                    "macd_signal": exponential_moving_average(
                        fast - slow, lengths, MACD_SIGNAL_SPAN
                    ),
                }
            )

    history = F.sort_array(collect_series(F.col("close_price"))).alias("history")
    return (
        get_valid_closes(prices)
        .groupBy("symbol")
        .agg(history)
        .mapInArrow(compute_macd_batches, _MACD_SCHEMA)
    )
