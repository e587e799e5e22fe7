"""Account summary and daily trading marts, built from the trade fact table.

Both aggregate before joining, so map-side partial aggregation reduces a hot account or symbol to a
few rows. The same aggregations also work on streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.money import PRICE, rounded_ratio
from tapehouse.sources.spec import SINGLE_PARTITION, TableSpec, by_month

ACCOUNT_SUMMARY = TableSpec(
    layer="mart",
    name="mart_account_summary",
    columns={
        "account_id": "string",
        "user_name": "string",
        "account_type": "string",
        "balance": "decimal(15,2)",
        "total_trades": "bigint",
        "total_traded_amount": "decimal(25,2)",
        "first_trade_at": "timestamp_ntz",
        "last_trade_at": "timestamp_ntz",
    },
    key=("account_id",),
    partitioning=SINGLE_PARTITION,
)

DAILY_TRADING = TableSpec(
    layer="mart",
    name="mart_daily_trading",
    columns={
        "trade_date": "date",
        "symbol": "string",
        "company_name": "string",
        "sector": "string",
        "exchange": "string",
        "total_trades": "bigint",
        "total_quantity": "bigint",
        "total_amount": "decimal(25,2)",
        "avg_price": "decimal(10,2)",
    },
    key=("trade_date", "symbol"),
    partitioning=by_month("trade_date"),
)


def account_totals(trades: DataFrame) -> DataFrame:
    """Compute each account's trade count, gross amount (buys plus sells) and trade time range."""
    return trades.groupBy("account_id").agg(
        F.count("*").alias("total_trades"),
        F.sum("total_amount").alias("total_traded_amount"),
        F.min("traded_at").alias("first_trade_at"),
        F.max("traded_at").alias("last_trade_at"),
    )


def join_account_activity(
    accounts: DataFrame, totals: DataFrame, how: str = "left"
) -> DataFrame:
    """Join accounts to ``account_totals``, filling missing trade counts and amounts with zero."""
    return (
        accounts.join(totals, "account_id", how)
        .fillna(0, ["total_trades", "total_traded_amount"])
        .select(*ACCOUNT_SUMMARY.columns)
    )


def mart_account_summary(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Return each account's balance and trading activity, excluding trades of unknown accounts."""
    return join_account_activity(accounts, account_totals(trades))


def daily_totals(trades: DataFrame) -> DataFrame:
    """Compute totals per day and symbol that are additive across batches. Null keys are kept."""
    return trades.groupBy(
        F.col("traded_at").cast("date").alias("trade_date"), "symbol"
    ).agg(
        F.count("*").alias("total_trades"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("priced_trades"),
    )


def join_stock_attributes(totals: DataFrame, stocks: DataFrame) -> DataFrame:
    """Enrich ``daily_totals`` with stock attributes, if known, and the unweighted average price."""
    attributes = stocks.select("symbol", "company_name", "sector", "exchange")
    avg_price = rounded_ratio(F.col("price_sum"), F.col("priced_trades"), PRICE)
    return totals.join(attributes, "symbol", "left").withColumn("avg_price", avg_price)


def mart_daily_trading(trades: DataFrame, stocks: DataFrame) -> DataFrame:
    """Build the daily trading mart, with one row per trade date and symbol."""
    return join_stock_attributes(daily_totals(trades), stocks).select(
        *DAILY_TRADING.columns
    )


def order_daily_trading(mart: DataFrame) -> DataFrame:
    """Sort the mart for display by trade date, then amount, both descending with nulls first."""
    return mart.orderBy(
        F.desc_nulls_first("trade_date"), F.desc_nulls_first("total_amount")
    )
