"""Time-series checks on price bars: restatements, gaps and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.calendar import date_array, join_by_date, market_calendar
from tapehouse.sources.schemas import BAR_KEY, BAR_PRICES
from tapehouse.sources.scratch import create_summary_df


def find_restatements(archived_bars: DataFrame) -> DataFrame:
    """Return bars that changed since their previous fetch. The insert-only load ignores these."""
    fetch_window = Window.partitionBy(*BAR_KEY).orderBy("fetch_date")
    return (
        archived_bars.withColumn("prices", F.struct(*BAR_PRICES))
        .withColumn(
            "before",
            F.lag(F.struct("fetch_date", "prices", "volume")).over(fetch_window),
        )
        .withColumn("prices_changed", ~F.equal_null("prices", "before.prices"))
        .filter(
            "before IS NOT NULL AND (prices_changed OR NOT volume <=> before.volume)"
        )
        .select(
            *BAR_KEY,
            "fetch_date",
            F.col("before.fetch_date").alias("previous_fetch_date"),
            F.col("before.prices.close_price").alias("previous_close_price"),
            "close_price",
            F.col("before.volume").alias("previous_volume"),
            "volume",
            "prices_changed",
        )
    )


def find_bar_gaps(prices: DataFrame) -> DataFrame:
    """Return each range of consecutive trading days missing after a symbol's first bar.

    Gaps are derived from consecutive bars, which avoids generating a row per missing day.
    """
    calendar = market_calendar(prices)
    calendar_df = create_summary_df(
        prices.sparkSession,
        list(enumerate(calendar)),
        {"day_no": "int", "price_date": "date"},
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day_no")
    trading_days = date_array(calendar)
    gap_start = F.col("day_no") + 1
    gap_end_exclusive = F.coalesce("next_day_no", F.lit(len(calendar)))
    return (
        join_by_date(prices, calendar_df, "price_date")
        .withColumn("next_day_no", F.lead("day_no").over(symbol_window))
        .filter(gap_end_exclusive > gap_start)
        .select(
            "symbol",
            F.get(trading_days, gap_start).alias("gap_start"),
            F.get(trading_days, gap_end_exclusive - 1).alias("gap_end"),
            (gap_end_exclusive - gap_start).cast("bigint").alias("missing_days"),
            F.isnull("next_day_no").alias("still_open"),
        )
    )


def summarize_load_delays(prices: DataFrame) -> DataFrame:
    """Count loaded and late-arriving bars per load date.

    A bar is late if its date is at or below the high-water mark of earlier days' loads. The price
    fact's incremental load only picks up newer dates, so late bars require a catch-up run.
    """
    loaded_bars = prices.filter("created_at IS NOT NULL").select(
        F.col("created_at").cast("date").alias("load_date"), *BAR_KEY
    )
    is_late = F.col("price_date") <= F.col("reached_before")
    return (
        join_by_date(loaded_bars, _prior_high_water_marks(loaded_bars), "load_date")
        .groupBy("load_date")
        .agg(
            F.count("*").alias("bars_loaded"),
            F.count_if(is_late).alias("late_bars"),
            F.count_distinct(F.when(is_late, F.col("symbol"))).alias("late_symbols"),
            F.max(F.datediff("load_date", "price_date")).alias("longest_delay_days"),
        )
    )


def _prior_high_water_marks(bars: DataFrame) -> DataFrame:
    """Return, for each load date, the latest price date loaded on any earlier day."""
    rows, high_water_mark = [], None
    for load_date, max_date in sorted(
        bars.groupBy("load_date").agg(F.max("price_date")).collect()
    ):
        rows.append((load_date, high_water_mark))
        high_water_mark = max(high_water_mark or max_date, max_date)
    return create_summary_df(
        bars.sparkSession, rows, {"load_date": "date", "reached_before": "date"}
    )
