"""Schemas for the five raw tables and their source feeds and vendor data."""

from tapehouse.sources.spec import SINGLE_PARTITION, RawTableSpec, TableSpec, by_month

BAR_KEY = ("symbol", "price_date")
FETCH_KEY = ("symbol", "fetch_date")
BAR_PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*BAR_PRICES, "volume")

# Accepted values for the enum columns.
SECTORS = (
    "Technology",
    "Finance",
    "Healthcare",
    "Energy",
    "Consumer Discretionary",
    "Consumer Staples",
)
EXCHANGES = ("NASDAQ", "NYSE")
ACCOUNT_TYPES = ("individual", "institutional")
SIDES = ("buy", "sell")
ORDER_STATUSES = ("filled", "cancelled", "partial")

RAW_STOCKS = RawTableSpec(
    name="raw_stocks",
    columns={
        "symbol": "string",
        "company_name": "string",
        "sector": "string",
        "exchange": "string",
        "created_at": "timestamp_ntz",
    },
    key=("symbol",),
    partitioning=SINGLE_PARTITION,
    max_lengths={"symbol": 10, "company_name": 100, "sector": 50, "exchange": 20},
    required=("symbol", "company_name"),
)

RAW_ACCOUNTS = RawTableSpec(
    name="raw_accounts",
    columns={
        "account_id": "string",
        "user_name": "string",
        "email": "string",
        "account_type": "string",
        "balance": "decimal(15,2)",
        "created_at": "timestamp_ntz",
    },
    key=("account_id",),
    partitioning=SINGLE_PARTITION,
    max_lengths={"account_id": 20, "user_name": 100, "email": 100, "account_type": 20},
    required=("account_id", "user_name"),
)

RAW_ORDERS = RawTableSpec(
    name="raw_orders",
    columns={
        "order_id": "string",
        "account_id": "string",
        "symbol": "string",
        "order_type": "string",
        "quantity": "int",
        "price": "decimal(10,2)",
        "status": "string",
        "created_at": "timestamp_ntz",
    },
    key=("order_id",),
    partitioning=by_month("created_at"),
    max_lengths={
        "order_id": 20,
        "account_id": 20,
        "symbol": 10,
        "order_type": 10,
        "status": 20,
    },
    required=("order_id",),
    parents={"account_id": RAW_ACCOUNTS, "symbol": RAW_STOCKS},
)

RAW_TRADES = RawTableSpec(
    name="raw_trades",
    columns={
        "trade_id": "string",
        "order_id": "string",
        "account_id": "string",
        "symbol": "string",
        "trade_type": "string",
        "quantity": "int",
        "price": "decimal(10,2)",
        "total_amount": "decimal(15,2)",
        "traded_at": "timestamp_ntz",
    },
    key=("trade_id",),
    partitioning=by_month("traded_at"),
    max_lengths={
        "trade_id": 20,
        "order_id": 20,
        "account_id": 20,
        "symbol": 10,
        "trade_type": 10,
    },
    required=("trade_id",),
    parents={"order_id": RAW_ORDERS, "account_id": RAW_ACCOUNTS, "symbol": RAW_STOCKS},
    time_column="traded_at",
)

RAW_DAILY_PRICES = RawTableSpec(
    name="raw_daily_prices",
    columns={
        "id": "bigint",
        "symbol": "string",
        "price_date": "date",
        **dict.fromkeys(BAR_PRICES, "decimal(10,2)"),
        "volume": "bigint",
        "created_at": "timestamp_ntz",
    },
    key=("id",),
    partitioning=by_month("price_date"),
    max_lengths={"symbol": 10},
    required=("id", "symbol", "price_date"),
    parents={"symbol": RAW_STOCKS},
)

# In dependency order: parent tables come before the tables that reference them.
FEED_TARGET_TABLES = (RAW_STOCKS, RAW_ACCOUNTS, RAW_ORDERS, RAW_TRADES)
RAW_TABLES = {spec.name: spec for spec in (*FEED_TARGET_TABLES, RAW_DAILY_PRICES)}


def _build_feed_spec(name: str, target: RawTableSpec) -> TableSpec:
    columns = {"line_no": "bigint", **dict.fromkeys(target.columns, "string")}
    return TableSpec(layer="landing", name=name, columns=columns, key=("line_no",))


# Each feed has ``line_no`` (arrival order), followed by its raw table's columns as strings.
STOCK_FEED = _build_feed_spec("stock_feed", RAW_STOCKS)
ACCOUNT_FEED = _build_feed_spec("account_feed", RAW_ACCOUNTS)
ORDER_FEED = _build_feed_spec("order_feed", RAW_ORDERS)
TRADE_FEED = _build_feed_spec("trade_feed", RAW_TRADES)
FEED_BY_TABLE = {
    RAW_STOCKS.name: STOCK_FEED,
    RAW_ACCOUNTS.name: ACCOUNT_FEED,
    RAW_ORDERS.name: ORDER_FEED,
    RAW_TRADES.name: TRADE_FEED,
}

PRICE_PAYLOADS = TableSpec(
    layer="landing",
    name="price_payloads",
    columns={
        "payload_id": "bigint",
        "symbol": "string",
        "fetch_date": "date",
        "body": "string",
    },
    key=("payload_id",),
)

ARCHIVED_BARS = TableSpec(
    layer="landing",
    name="archived_bars",
    columns={
        "symbol": "string",
        "fetch_date": "date",
        "price_date": "date",
        **dict.fromkeys(BAR_PRICES, "double"),
        "volume": "bigint",
    },
    key=(*FETCH_KEY, "price_date"),
)
