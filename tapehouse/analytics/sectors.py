"""Daily sector-level analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.analytics.price_series import (
    get_valid_closes,
    compute_daily_returns,
    symbol_date_window,
)
from tapehouse.functions.money import percent_change
from tapehouse.models.price_marts import RECENT_DAYS
from tapehouse.operators.calendar import date_array, join_by_date, market_calendar


def filter_stocks_with_sector(stocks: DataFrame) -> DataFrame:
    """Return the stocks with a non-null sector."""
    return stocks.filter("sector IS NOT NULL").select(
        "symbol", "company_name", "sector"
    )


def rank_top_movers(prices: DataFrame, stocks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top gainers and losers per day and sector, breaking ties by ascending symbol.

    Spark applies the rank filter in every task before the shuffle, so a large sector is never
    fully sorted.
    """
    group_cols = ("price_date", "sector", "direction")
    return_pct = F.col("return_pct")
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.abs(return_pct).desc(), "symbol"
    )
    return (
        compute_daily_returns(prices)
        .filter(return_pct != 0)
        .join(filter_stocks_with_sector(stocks), "symbol")
        .withColumn("direction", F.when(return_pct > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumnRenamed("return_pct", "price_change_pct")
        .select(
            *group_cols,
            "place",
            "symbol",
            "company_name",
            "close_price",
            "price_change_pct"
        )
    )


def compute_equal_weight_index(
    prices: DataFrame, stocks: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compound each sector's mean close-to-close growth into an index from ``base_level``."""
    close = F.col("close_price").cast("double")
    cumulative_window = Window.partitionBy("sector").orderBy("price_date")
    return (
        get_valid_closes(prices)
        .withColumn("growth", close / F.lag(close).over(symbol_date_window()))
        .join(filter_stocks_with_sector(stocks), "symbol")
        .groupBy("sector", "price_date")
        .agg(
            F.count("growth").alias("constituents"),
            F.avg("growth").alias("daily_growth"),
        )
        .fillna({"daily_growth": 1.0})
        .withColumn(
            "index_level",
            F.product("daily_growth").over(cumulative_window) * base_level,
        )
    )


def compute_sector_history(
    stocks: DataFrame, prices: DataFrame, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Compute the sector mart's trailing volume, return and volatility for every past market day.

    Unlike in the mart, each window ends at its ``as_of`` date.
    """
    as_of_col = F.explode(date_array(market_calendar(prices))).alias("as_of")
    stock_groups = stocks.select("symbol", "sector", "exchange")
    # Placeholder rows keep a group in the result on days when none of its stocks has prices.
    placeholders = stock_groups.drop("symbol").distinct().select("*", as_of_col)
    return (
        _compute_trailing_stats(
            prices, prices.sparkSession.range(1).select(as_of_col), lookback_days
        )
        .join(stock_groups, "symbol")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("as_of", "sector", "exchange")
        .agg(
            F.count("symbol").alias("priced_stocks"),
            F.sum("window_volume").alias("recent_30d_volume"),
            F.avg("mean_return").alias("avg_daily_return_pct"),
            F.avg("volatility").alias("avg_volatility_pct"),
        )
    )


def _compute_trailing_stats(
    prices: DataFrame, as_of_dates: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute per-symbol trailing stats for each of ``as_of_dates`` whose window contains a bar.

    A single sliding window avoids a range join between bars and dates. It only requires padding
    the missing days after each bar with empty rows.
    """
    gap_days = (
        F.datediff(F.lead("price_date").over(symbol_date_window()), "price_date") - 1
    )
    is_bar = F.col("age") == 0
    padded_bars = (
        prices.withColumn(
            "move", percent_change("open_price", "close_price").cast("double")
        )
        .withColumn("empty_days", F.least(gap_days, F.lit(lookback_days)))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            "symbol",
            F.date_add("price_date", "age").alias("as_of"),
            F.when(is_bar, F.col("move")).alias("move"),
            F.when(is_bar, F.col("volume")).alias("volume"),
        )
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date("as_of"))
        .rangeBetween(-lookback_days, 0)
    )
    return join_by_date(padded_bars, as_of_dates, "as_of", "left_semi").select(
        "symbol",
        "as_of",
        F.sum("volume").over(window).alias("window_volume"),
        F.avg("move").over(window).alias("mean_return"),
        F.stddev_samp("move").over(window).alias("volatility"),
    )
