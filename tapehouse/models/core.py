"""The star schema: two dimensions and three facts, joined on ``symbol`` and ``account_id``.

Each model selects its public columns explicitly, so adding columns to staging does not change
the published schema.
"""

from pyspark.sql import DataFrame

from tapehouse.sources.schemas import BAR_PRICES
from tapehouse.sources.spec import TableSpec, by_month

PRICE_FACT = TableSpec(
    layer="core",
    name="fct_daily_prices",
    columns={
        "price_id": "bigint",
        "symbol": "string",
        "price_date": "date",
        **dict.fromkeys(BAR_PRICES, "decimal(10,2)"),
        "volume": "bigint",
        "price_change": "decimal(12,2)",
        "price_change_pct": "decimal(20,4)",
        "created_at": "timestamp_ntz",
    },
    key=("price_id",),
    partitioning=by_month("price_date"),
)


def dim_stocks(stg_stocks: DataFrame) -> DataFrame:
    """Build the stock dimension, keyed by ``symbol``."""
    return stg_stocks.select(
        "symbol", "company_name", "sector", "exchange", "created_at"
    )


def dim_accounts(stg_accounts: DataFrame) -> DataFrame:
    """Build the account dimension, keyed by ``account_id``."""
    return stg_accounts.select(
        "account_id", "user_name", "email", "account_type", "balance", "created_at"
    )


def fct_orders(stg_orders: DataFrame) -> DataFrame:
    """Build the order fact, with one row per order, including cancelled orders."""
    return stg_orders.select(
        "order_id",
        "account_id",
        "symbol",
        "order_type",
        "quantity",
        "price",
        "order_amount",
        "status",
        "created_at",
    )


def fct_trades(stg_trades: DataFrame) -> DataFrame:
    """Build the trade fact, with one row per execution."""
    return stg_trades.select(
        "trade_id",
        "order_id",
        "account_id",
        "symbol",
        "trade_type",
        "quantity",
        "price",
        "total_amount",
        "traded_at",
    )


def fct_daily_prices(stg_daily_prices: DataFrame) -> DataFrame:
    """Build the full price fact. ``tapehouse.models.price_fact`` maintains the stored table."""
    return stg_daily_prices.select(*PRICE_FACT.columns)
