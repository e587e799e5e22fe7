"""Catalog of the fourteen models: their dependencies, materialization and publishing."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tapehouse.models import core, price_marts, staging, trade_marts
from tapehouse.models.price_fact import load_price_fact
from tapehouse.session import run_concurrently
from tapehouse.sources.inputs import RawTables
from tapehouse.sources.schemas import RAW_TABLES
from tapehouse.sources.spec import TableSpec
from tapehouse.sources.warehouse import Warehouse, open_raw_tables

LAYERS = ("staging", "core", "mart")


@dataclass(frozen=True)
class Model:
    """A model definition. ``build`` takes ``inputs`` in order. With no ``table``, it is a view."""

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    table: TableSpec | None = None
    needs_as_of: bool = False

    @property
    def name(self) -> str:
        """The model's relation name in SQL."""
        return self.build.__name__


# Listed in dependency order.
MODELS = {
    model.name: model
    for model in (
        Model("staging", staging.stg_stocks, ("raw_stocks",)),
        Model("staging", staging.stg_accounts, ("raw_accounts",)),
        Model("staging", staging.stg_orders, ("raw_orders",)),
        Model("staging", staging.stg_trades, ("raw_trades",)),
        Model("staging", staging.stg_daily_prices, ("raw_daily_prices",)),
        Model("core", core.dim_stocks, ("stg_stocks",)),
        Model("core", core.dim_accounts, ("stg_accounts",)),
        Model("core", core.fct_orders, ("stg_orders",)),
        Model("core", core.fct_trades, ("stg_trades",)),
        Model("core", core.fct_daily_prices, ("stg_daily_prices",), core.PRICE_FACT),
        Model(
            "mart",
            trade_marts.mart_account_summary,
            ("dim_accounts", "fct_trades"),
            trade_marts.ACCOUNT_SUMMARY,
        ),
        Model(
            "mart",
            trade_marts.mart_daily_trading,
            ("fct_trades", "dim_stocks"),
            trade_marts.DAILY_TRADING,
        ),
        Model(
            "mart",
            price_marts.mart_stock_performance,
            ("dim_stocks", "fct_daily_prices"),
            price_marts.STOCK_PERFORMANCE,
        ),
        Model(
            "mart",
            price_marts.mart_sector_performance,
            ("dim_stocks", "fct_daily_prices"),
            price_marts.SECTOR_PERFORMANCE,
            needs_as_of=True,
        ),
    )
}


def models_in(layer: str) -> list[str]:
    """Return the names of the models in a layer."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return [name for name, model in MODELS.items() if model.layer == layer]


def select_models(selection: Iterable[str]) -> list[str]:
    """Expand a selection of layers and models into model names. An empty selection means all."""
    selection = set(selection) or set(LAYERS)
    if unknown := selection - {*LAYERS, *MODELS}:
        raise ValueError(f"neither a layer nor a model: {', '.join(sorted(unknown))}")
    return [name for name, model in MODELS.items() if selection & {name, model.layer}]


class Catalog:
    """Resolves a warehouse's raw tables and models by name for a single run.

    Each relation is resolved once, so every step reads the same snapshot of the raw files. Rows
    loaded after the staging checks therefore cannot reach the marts without validation.

    Materialized models listed in ``inlined`` are treated as views, so a mart can be built directly
    from the raw tables. Raw tables come from the warehouse unless ``raw`` overrides them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: date | None = None,
        inlined: Iterable[str] = (),
        raw: RawTables | None = None,
    ):
        self.warehouse = warehouse
        self.as_of = as_of
        self._inlined = set(inlined)
        self._raw = raw or warehouse
        self._resolved: dict[str, DataFrame] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, path: str, as_of: date | None = None) -> Self:
        """Create a scratch-backed catalog over the raw tables of an input folder or warehouse."""
        raw = open_raw_tables(spark, path)
        return cls(Warehouse.scratch(spark), as_of, [core.PRICE_FACT.name], raw)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a relation as exposed to SQL: its table if materialized, otherwise a lazy view."""
        if name not in self._resolved:
            self._resolved.setdefault(name, self._resolve(name))
        return self._resolved[name]

    def compute(self, name: str) -> DataFrame:
        """Build a model from its inputs, ignoring any stored table for the model itself."""
        model = MODELS[name]
        if model.needs_as_of and self.as_of is None:
            raise ValueError(f"{name} needs an as_of date")
        parameters = {"as_of": self.as_of} if model.needs_as_of else {}
        return model.build(*(self[source] for source in model.inputs), **parameters)

    def publish(self, names: Iterable[str], full_refresh: bool = False) -> None:
        """Refresh models layer by layer and register them as temporary views.

        Marts are overwritten. The price fact is loaded incrementally unless ``full_refresh``.
        """
        names = list(names)
        for layer in LAYERS:
            table_models = [
                name
                for name in models_in(layer)
                if name in names and MODELS[name].table
            ]
            writes = [partial(self._store, name, full_refresh) for name in table_models]
            run_concurrently(self.warehouse.spark, writes)
        self.expose(names)

    def expose(self, names: Iterable[str]) -> None:
        """Register relations as temporary views without refreshing them."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def _resolve(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self._raw.read(RAW_TABLES[name])
        spec = MODELS[name].table
        if spec is None or name in self._inlined:
            return self.compute(name)
        if not self.warehouse.has(spec):
            raise LookupError(f"{name} has not been published in {self.warehouse.root}")
        return self.warehouse.read(spec)

    def _store(self, name: str, full_refresh: bool) -> None:
        table = self.warehouse.table(MODELS[name].table)
        if table.spec is core.PRICE_FACT:
            load_price_fact(table, self["stg_daily_prices"], full_refresh)
        else:
            table.overwrite(self.compute(name))
        self._resolved[name] = table.read()
