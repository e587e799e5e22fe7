"""The 119 checks declared on the models: 60 in staging, 39 in core and 20 on the marts."""

from collections.abc import Iterable, Mapping, Sequence

from tapehouse.quality.checks import (
    AcceptedValues,
    Check,
    ConsistentBar,
    NotNull,
    Positive,
    Relationship,
    Unique,
)
from tapehouse.sources import schemas
from tapehouse.sources.schemas import BAR_VALUES

_ACCEPTED_VALUES = {
    "sector": schemas.SECTORS,
    "exchange": schemas.EXCHANGES,
    "account_type": schemas.ACCOUNT_TYPES,
    "order_type": schemas.SIDES,
    "trade_type": schemas.SIDES,
    "status": schemas.ORDER_STATUSES,
}


def _build_model_checks(
    model: str,
    key: str | None = None,
    required: Sequence[str] = (),
    positive: Sequence[str] = (),
    listed: Sequence[str] = (),
    parents: Mapping[str, str] | None = None,
) -> list[Check]:
    """Build the checks for a model. The ``key`` column must be unique and non-null."""
    return [
        *([Unique(model, key), NotNull(model, key)] if key else []),
        *(NotNull(model, column) for column in required),
        *(Positive(model, column) for column in positive),
        *(AcceptedValues(model, column, _ACCEPTED_VALUES[column]) for column in listed),
        *(
            Relationship(model, column, parent)
            for column, parent in (parents or {}).items()
        ),
    ]


DECLARED_CHECKS = (
    *_build_model_checks(
        "stg_stocks",
        key="symbol",
        required=("company_name", "sector", "exchange"),
        listed=("sector", "exchange"),
    ),
    *_build_model_checks(
        "stg_accounts",
        key="account_id",
        required=("user_name", "account_type", "balance"),
        positive=("balance",),
        listed=("account_type",),
    ),
    *_build_model_checks(
        "stg_orders",
        key="order_id",
        required=("account_id", "symbol", "order_type", "quantity", "price", "status"),
        positive=("quantity", "price", "order_amount"),
        listed=("order_type", "status"),
        parents={"account_id": "stg_accounts", "symbol": "stg_stocks"},
    ),
    *_build_model_checks(
        "stg_trades",
        key="trade_id",
        required=(
            "order_id",
            "account_id",
            "symbol",
            "trade_type",
            "quantity",
            "price",
            "total_amount",
        ),
        positive=("quantity", "price", "total_amount"),
        listed=("trade_type",),
        parents={
            "order_id": "stg_orders",
            "account_id": "stg_accounts",
            "symbol": "stg_stocks",
        },
    ),
    *_build_model_checks(
        "stg_daily_prices",
        key="price_id",
        required=("symbol", "price_date", *BAR_VALUES),
        positive=BAR_VALUES,
        parents={"symbol": "stg_stocks"},
    ),
    *_build_model_checks(
        "dim_stocks", key="symbol", required=("company_name", "sector", "exchange")
    ),
    *_build_model_checks(
        "dim_accounts",
        key="account_id",
        required=("account_type", "balance"),
        positive=("balance",),
        listed=("account_type",),
    ),
    *_build_model_checks(
        "fct_orders",
        key="order_id",
        required=("account_id", "symbol", "quantity", "price"),
        positive=("quantity", "price"),
        parents={"account_id": "dim_accounts", "symbol": "dim_stocks"},
    ),
    *_build_model_checks(
        "fct_trades",
        key="trade_id",
        required=("account_id", "symbol", "total_amount"),
        positive=("total_amount",),
        parents={"account_id": "dim_accounts", "symbol": "dim_stocks"},
    ),
    *_build_model_checks(
        "fct_daily_prices",
        key="price_id",
        required=("symbol", "price_date"),
        positive=BAR_VALUES,
        parents={"symbol": "dim_stocks"},
    ),
    *_build_model_checks(
        "mart_account_summary",
        key="account_id",
        required=("account_type", "balance", "total_trades"),
        positive=("balance",),
        listed=("account_type",),
    ),
    *_build_model_checks(
        "mart_daily_trading",
        required=("trade_date", "symbol", "total_trades", "total_amount"),
    ),
    *_build_model_checks(
        "mart_stock_performance", key="symbol", required=("company_name", "sector")
    ),
    # The mart's grain is (sector, exchange), so a sector on two exchanges fails this key check.
    *_build_model_checks(
        "mart_sector_performance",
        key="sector",
        required=("stock_count", "total_volume"),
        positive=("stock_count",),
    ),
)

# Stricter price bar checks that a quality gate runs only when enabled.
OPTIONAL_BAR_CHECKS = (
    Unique("stg_daily_prices", "symbol,price_date"),
    ConsistentBar("stg_daily_prices", "price_id"),
)


def get_declared_checks(
    models: Iterable[str], check_type: type[Check] = Check
) -> list[Check]:
    """Return the declared checks for the given models, optionally filtered by type."""
    models = set(models)
    return [
        check
        for check in DECLARED_CHECKS
        if check.model in models and isinstance(check, check_type)
    ]
