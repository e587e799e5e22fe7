"""Stock performance and sector performance marts, built from the price fact table.

Per-symbol metrics are defined as three sets of aggregate expressions. Each mart combines the sets
it needs in a single aggregation, so it scans and shuffles the fact table once and avoids a sort.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.money import PERCENT, PRICE
from tapehouse.sources.spec import SINGLE_PARTITION, TableSpec

RECENT_DAYS = 30

STOCK_PERFORMANCE = TableSpec(
    layer="mart",
    name="mart_stock_performance",
    columns={
        "symbol": "string",
        "company_name": "string",
        "sector": "string",
        "exchange": "string",
        "latest_price_date": "date",
        "latest_close_price": "decimal(10,2)",
        "latest_price_change": "decimal(12,2)",
        "latest_price_change_pct": "decimal(20,4)",
        "avg_close_price": "double",
        "all_time_high": "decimal(10,2)",
        "all_time_low": "decimal(10,2)",
        "total_volume": "bigint",
    },
    key=("symbol",),
    partitioning=SINGLE_PARTITION,
)

SECTOR_PERFORMANCE = TableSpec(
    layer="mart",
    name="mart_sector_performance",
    columns={
        "sector": "string",
        "exchange": "string",
        "stock_count": "bigint",
        "sector_avg_price": "decimal(10,2)",
        "sector_all_time_high": "decimal(10,2)",
        "sector_all_time_low": "decimal(10,2)",
        "total_volume": "bigint",
        "recent_30d_volume": "bigint",
        "avg_daily_return_pct": "decimal(20,4)",
        "avg_volatility_pct": "decimal(20,4)",
    },
    key=("sector", "exchange"),
    partitioning=SINGLE_PARTITION,
)


def filter_trailing_window(
    prices: DataFrame, as_of: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Return bars dated on or after ``as_of`` minus ``days``. No upper bound is applied."""
    return prices.filter(_is_recent(as_of, days))


def get_latest_bars(prices: DataFrame) -> DataFrame:
    """Return each symbol's latest date with its close and price change, even if those are null."""
    return prices.groupBy("symbol").agg(*_latest_bar_aggs())


def price_stats(prices: DataFrame) -> DataFrame:
    """Compute the all-time bar count, average close, high, low and total volume per symbol."""
    return prices.groupBy("symbol").agg(*_all_time_aggs())


def recent_stats(prices: DataFrame, as_of: date) -> DataFrame:
    """Compute trailing-window mean return, volatility (sample stddev) and volume per symbol."""
    return (
        filter_trailing_window(prices, as_of)
        .groupBy("symbol")
        .agg(*_recent_aggs(as_of))
    )


def stock_snapshot(prices: DataFrame) -> DataFrame:
    """Compute the ``get_latest_bars`` and ``price_stats`` metrics in a single pass."""
    return prices.groupBy("symbol").agg(*_latest_bar_aggs(), *_all_time_aggs())


def mart_stock_performance(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per stock with its snapshot metrics, which are null if it has no bars."""
    return stocks.join(stock_snapshot(prices), "symbol", "left").to(
        STOCK_PERFORMANCE.schema
    )


def join_stock_level(stocks: DataFrame, prices: DataFrame, as_of: date) -> DataFrame:
    """Join each stock to its ``price_stats`` and ``recent_stats``, computed in a single pass."""
    metrics = prices.groupBy("symbol").agg(*_all_time_aggs(), *_recent_aggs(as_of))
    return stocks.select("symbol", "sector", "exchange").join(metrics, "symbol", "left")


def sector_totals(stock_metrics: DataFrame) -> DataFrame:
    """Aggregate ``join_stock_level`` output by sector and exchange, weighting stocks equally."""
    # Averages such as 1/3 have finite precision, so averaging them can land just below a rounding
    # midpoint. Rounding off the trailing digits first restores the midpoint before the cast.
    return stock_metrics.groupBy("sector", "exchange").agg(
        F.count("*").alias("stock_count"),
        F.round(F.avg("avg_close_price"), 16).cast(PRICE).alias("sector_avg_price"),
        F.max("all_time_high").alias("sector_all_time_high"),
        F.min("all_time_low").alias("sector_all_time_low"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("recent_volume").alias("recent_30d_volume"),
        F.round(F.avg("avg_daily_return_pct"), 16)
        .cast(PERCENT)
        .alias("avg_daily_return_pct"),
        F.round(F.avg("volatility_pct"), 12).cast(PERCENT).alias("avg_volatility_pct"),
    )


def mart_sector_performance(
    stocks: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Compute price, volume, and recent return and volatility metrics per sector and exchange."""
    return sector_totals(join_stock_level(stocks, prices, as_of))


def order_sectors(mart: DataFrame) -> DataFrame:
    """Sort the mart for display by total volume descending, nulls first."""
    return mart.orderBy(F.desc_nulls_first("total_volume"))


def _latest_bar_aggs() -> list[Column]:
    return [
        F.max("price_date").alias("latest_price_date"),
        F.max_by("close_price", "price_date").alias("latest_close_price"),
        F.max_by("price_change", "price_date").alias("latest_price_change"),
        F.max_by("price_change_pct", "price_date").alias("latest_price_change_pct"),
    ]


def _all_time_aggs() -> list[Column]:
    return [
        F.count("*").alias("total_trading_days"),
        # sum / count keeps at least 12 decimal places; ``avg`` only adds 4 to the input scale.
        F.try_divide(F.sum("close_price"), F.count("close_price")).alias(
            "avg_close_price"
        ),
        F.max("high_price").alias("all_time_high"),
        F.min("low_price").alias("all_time_low"),
        F.sum("volume").alias("total_volume"),
    ]


def _recent_aggs(as_of: date) -> list[Column]:
    is_recent = _is_recent(as_of, RECENT_DAYS)
    daily_return = F.when(is_recent, F.col("price_change_pct"))
    # Reducing the sum's precision lets the division keep more decimal places.
    return_sum = F.sum(daily_return).cast("decimal(22,4)")
    return [
        F.try_divide(return_sum, F.count(daily_return)).alias("avg_daily_return_pct"),
        F.stddev_samp(daily_return).alias("volatility_pct"),
        F.sum(F.when(is_recent, F.col("volume"))).alias("recent_volume"),
    ]


def _is_recent(as_of: date, days: int) -> Column:
    return F.col("price_date") >= as_of - timedelta(days)
