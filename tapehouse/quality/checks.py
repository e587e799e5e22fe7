"""Data-quality check types. Each check returns its violations and passes if there are none.

Only ``NotNull`` fails on nulls. String comparisons are exact. To add a custom check, subclass
``RowCheck`` for a row-level rule, or ``Check`` otherwise.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.conditions import all_of, any_of
from tapehouse.operators.skew import skew_join
from tapehouse.sources.schemas import BAR_PRICES
from tapehouse.sources.scratch import materialize


class Relations(Protocol):
    """A lookup of DataFrames by name, such as a dictionary or a ``Catalog``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def is_inconsistent_bar(strict: bool = False) -> Column:
    """Return a predicate for bars where high < low, high < open or low > close.

    ``strict`` also matches high < close and low > open. The result is never null.
    """
    open_, high, low, close = map(F.col, BAR_PRICES)
    is_inconsistent = (high < low) | (high < open_) | (low > close)
    if strict:
        is_inconsistent |= (high < close) | (low > open_)
    return F.coalesce(is_inconsistent, F.lit(False))


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``n_records`` count."""
    return _value_counts(df, columns).filter("n_records > 1")


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return each distinct value not in ``values`` with its ``n_records`` count."""
    return _value_counts(df.filter(~F.col(column).isin(*values)), [column])


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose ``column`` has no matching ``parent_key`` in ``parent``.

    The child's primary key must be its first column.
    """
    keys = parent.select(F.col(parent_key).alias(column))
    non_null_rows = child.filter(F.isnotnull(column))
    orphans = skew_join(
        non_null_rows, keys, [column], "left_anti", spread_by=child.columns[0]
    )
    return orphans.select(*child.columns)


def find_orphan_keys(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return distinct child keys missing from the parent. Only ``column`` is read or shuffled."""
    foreign_keys = child.select(column).dropna().distinct()
    return foreign_keys.join(parent.select(column), column, "left_anti")


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("n_records"))
    )


@dataclass(frozen=True)
class Check(ABC):
    """A check declared on one column of one model."""

    name: ClassVar[str]
    model: str
    column: str

    @abstractmethod
    def offenders(self, relations: Relations) -> DataFrame:
        """Return one row per violation."""


class ValueCountCheck(Check):
    """A check evaluated from value counts. All such checks on a model share a single scan."""

    @abstractmethod
    def tallied(self) -> Column:
        """Return the string expression to count by, which is null for rows to ignore."""

    @staticmethod
    @abstractmethod
    def failures(occurrences: Column) -> Column:
        """Return the failure count for a value with the given number of occurrences."""

    @abstractmethod
    def mark(self, df: DataFrame, relations: Relations, flag: str) -> DataFrame:
        """Add a ``flag`` column to the model's rows in ``df`` that is true for failing rows."""

    def shown_value(self) -> Column:
        """Return the value to report alongside a failing row's key."""
        return F.col(self.column).cast("string")

    def excused_by(self) -> str | None:
        """Return the reference model, if any, whose ``tallied`` values always pass this check."""
        return None


class RowCheck(ValueCountCheck):
    """A check evaluated independently for each row."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def offenders(self, relations: Relations) -> DataFrame:
        return relations[self.model].filter(self.fails())

    def mark(self, df: DataFrame, relations: Relations, flag: str) -> DataFrame:
        return df.withColumn(flag, self.fails())

    def tallied(self) -> Column:
        return F.when(self.fails(), "fails")

    @staticmethod
    def failures(occurrences: Column) -> Column:
        return occurrences


def fails_any(row_checks: Sequence[RowCheck]) -> Column:
    """Return a predicate that is true for rows failing at least one of the checks."""
    return any_of(check.fails() for check in row_checks)


class NotNull(RowCheck):
    """Reports one failure per row with a null value."""

    name = "not_null"

    def fails(self) -> Column:
        return F.isnull(self.column)


class Positive(RowCheck):
    """Reports one failure per row with a zero or negative value."""

    name = "positive_value"

    def fails(self) -> Column:
        return F.col(self.column) <= 0


@dataclass(frozen=True)
class ConsistentBar(RowCheck):
    """Reports one failure per bar with inconsistent OHLC prices. ``column`` is the bar's ID."""

    name = "ohlc_valid"
    strict: bool = False

    def fails(self) -> Column:
        return is_inconsistent_bar(self.strict)

    def shown_value(self) -> Column:
        return F.lit(None).cast("string")


class KeyCheck(ValueCountCheck):
    """A cross-row check in which all rows sharing a key pass or fail together."""

    @abstractmethod
    def offending_keys(self, relations: Relations) -> DataFrame:
        """Return the distinct keys that fail the check."""

    def mark(
        self,
        df: DataFrame,
        relations: Relations,
        flag: str,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Flag failing rows. Pass ``keys`` to reuse already materialized ``offending_keys``."""
        keys = materialize(self.offending_keys(relations)) if keys is None else keys
        model_df = relations[self.model]
        flagged_keys = keys.withColumn(flag, F.lit(True))
        joined = skew_join(
            df,
            flagged_keys,
            keys.columns,
            "left",
            spread_by=model_df.columns[0],
            sample=model_df,
        )
        return joined.withColumn(flag, F.isnotnull(flag))


class Unique(KeyCheck):
    """Reports one failure per duplicate key. A comma-separated ``column`` is a composite key."""

    name = "unique"

    @property
    def key(self) -> list[str]:
        """The columns that make up the unique key."""
        return self.column.split(",")

    def offenders(self, relations: Relations) -> DataFrame:
        return check_unique(relations[self.model], self.key)

    def offending_keys(self, relations: Relations) -> DataFrame:
        return self.offenders(relations).select(*self.key)

    def shown_value(self) -> Column:
        return (
            super().shown_value() if len(self.key) == 1 else F.lit(None).cast("string")
        )

    def tallied(self) -> Column:
        if len(self.key) == 1:
            return F.col(self.column).cast("string")
        key_parts = F.array(*(F.col(name).cast("string") for name in self.key))
        return F.when(all_of(map(F.isnotnull, self.key)), F.to_json(key_parts))

    @staticmethod
    def failures(occurrences: Column) -> Column:
        return (occurrences > 1).cast("int")


@dataclass(frozen=True)
class AcceptedValues(ValueCountCheck):
    """Reports one failure per distinct value not in ``values``."""

    name = "accepted_values"
    values: tuple[str, ...]

    def offenders(self, relations: Relations) -> DataFrame:
        return check_accepted_values(relations[self.model], self.column, self.values)

    def mark(self, df: DataFrame, relations: Relations, flag: str) -> DataFrame:
        return df.withColumn(flag, self.tallied().isNotNull())

    def tallied(self) -> Column:
        value = F.col(self.column)
        return F.when(~value.isin(*self.values), value.cast("string"))

    @staticmethod
    def failures(occurrences: Column) -> Column:
        return (occurrences > 0).cast("int")


@dataclass(frozen=True)
class Relationship(KeyCheck):
    """Reports one failure per row whose foreign key is not in ``parent``'s same-named column."""

    name = "relationships"
    parent: str

    def offenders(self, relations: Relations) -> DataFrame:
        child = relations[self.model]
        parent = relations[self.parent]
        return check_relationship(child, self.column, parent, self.column)

    def offending_keys(self, relations: Relations) -> DataFrame:
        return find_orphan_keys(
            relations[self.model], self.column, relations[self.parent]
        )

    def tallied(self) -> Column:
        return F.col(self.column).cast("string")

    @staticmethod
    def failures(occurrences: Column) -> Column:
        return occurrences

    def excused_by(self) -> str:
        return self.parent
