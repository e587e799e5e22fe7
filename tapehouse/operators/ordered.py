"""Skew-tolerant running aggregates and ranks over ordered rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapehouse.operators.keyed import join_null_safe
from tapehouse.operators.skew import SPLITS_COLUMN, find_hot_keys
from tapehouse.sources.scratch import materialize, create_summary_df

_SLICE = "_slice"

Aggregate = Callable[[Column | str], Column]
Values = Mapping[str, Column | str]


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for running aggregates over rows grouped by ``keys`` and sorted by ``order``.

    A window function sorts an entire group in one task, which is fine for non-skewed groups. Hot
    groups are range-partitioned into evenly sized slices. Each slice evaluates the window
    independently and combines the result with a carry, the aggregate from the other slices.

    Each method adds one column per keyword argument. Summed columns must not contain nulls::

        OrderedGroups.of(trades, ["account_id"], ["trade_id"]).running_sum(held="shares").rows()
    """

    keys: Sequence[str]
    order: Sequence[str]
    _ordinary: DataFrame
    _sliced: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Group ``df`` by ``keys``. ``order`` must have no ties within a group."""
        hot_keys = find_hot_keys(df, keys)
        if hot_keys is None:
            return cls(keys, order, df, None)
        annotated = hot_keys.with_splits(df)
        is_hot = F.col(SPLITS_COLUMN) > 1
        hot_rows = annotated.filter(is_hot).drop(SPLITS_COLUMN)
        ordinary = annotated.filter(~is_hot).drop(SPLITS_COLUMN)
        partitioned = hot_rows.repartitionByRange(hot_keys.total_splits, *keys, *order)
        # Every job resamples the range boundaries, so materialize to keep slice IDs stable.
        sliced = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
        return cls(keys, order, ordinary, sliced)

    def running_sum(self, **values: Column | str) -> Self:
        """Add the sum from the group's first row through the current row."""
        return self._running(F.sum, _add_carry, F.asc, values)

    def remaining_sum(self, **values: Column | str) -> Self:
        """Add the sum from the current row through the group's last row."""
        return self._running(F.sum, _add_carry, F.desc, values)

    def running_min(self, **values: Column | str) -> Self:
        """Add the minimum from the group's first row through the current row."""
        return self._running(F.min, F.least, F.asc, values)

    def preceding_max(self, **values: Column | str) -> Self:
        """Add the maximum non-null value in the group's preceding rows, or null if none."""
        return self._running(F.max, F.greatest, F.asc, values, through=-1)

    def following_min(self, **values: Column | str) -> Self:
        """Add the minimum non-null value in the group's following rows, or null if none."""
        return self._running(F.min, F.least, F.desc, values, through=-1)

    def group_sum(self, **values: Column | str) -> Self:
        """Add the sum over the entire group."""
        group_window = Window.partitionBy(*self.keys)
        ordinary = _with_window_aggregates(self._ordinary, F.sum, group_window, values)
        if self._sliced is None:
            return replace(self, _ordinary=ordinary)
        sliced = self._with_carries(self._sliced, F.sum, group_window, values)
        sliced = sliced.withColumnsRenamed(
            {_carry_column_name(name): name for name in values}
        )
        return replace(self, _ordinary=ordinary, _sliced=sliced)

    def derive(self, **values: Column) -> Self:
        """Add columns computed from the current row only."""
        sliced = None if self._sliced is None else self._sliced.withColumns(values)
        return replace(
            self, _ordinary=self._ordinary.withColumns(values), _sliced=sliced
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        if self._sliced is None:
            return self._ordinary
        return self._ordinary.unionByName(self._sliced.drop(_SLICE))

    def _running(
        self,
        aggregate: Aggregate,
        combine: Callable[[str, str], Column],
        direction: Callable[[str], Column],
        values: Values,
        through: int = 0,
    ) -> Self:
        def build_window(
            keys: Sequence[str], order: Sequence[str], through: int
        ) -> WindowSpec:
            window = Window.partitionBy(*keys).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, through)

        group_window = build_window(self.keys, self.order, through)
        ordinary = _with_window_aggregates(
            self._ordinary, aggregate, group_window, values
        )
        if self._sliced is None:
            return replace(self, _ordinary=ordinary)
        slice_window = build_window([*self.keys, _SLICE], self.order, through)
        carry_window = build_window(self.keys, [_SLICE], -1)
        sliced = _with_window_aggregates(self._sliced, aggregate, slice_window, values)
        sliced = self._with_carries(sliced, aggregate, carry_window, values)
        sliced = sliced.withColumns(
            {name: combine(name, _carry_column_name(name)) for name in values}
        )
        return replace(
            self,
            _ordinary=ordinary,
            _sliced=sliced.drop(*map(_carry_column_name, values)),
        )

    def _with_carries(
        self,
        df: DataFrame,
        aggregate: Aggregate,
        carry_window: WindowSpec,
        values: Values,
    ) -> DataFrame:
        slice_key = [*self.keys, _SLICE]
        slice_aggs = self._sliced.groupBy(*slice_key).agg(
            *(
                aggregate(value).alias(_carry_column_name(name))
                for name, value in values.items()
            )
        )
        carries = _with_window_aggregates(
            slice_aggs,
            aggregate,
            carry_window,
            {name: name for name in map(_carry_column_name, values)},
        )
        # Materialize the carries so Spark knows their size and can decide whether to broadcast.
        return join_null_safe(df, materialize(carries), slice_key, "inner")


def with_global_rank(
    df: DataFrame, order: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Add a 1-based global rank without a single-partition sort. ``order`` must have no ties.

    Each range partition is numbered independently, then offset by the row count of earlier ones.
    """
    position_columns = {
        _SLICE: F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    numbered = materialize(df.orderBy(*order).withColumns(position_columns))
    # Collects only one row per sort partition.
    slice_stats = (
        numbered.groupBy(_SLICE).agg(F.min("_position"), F.count("*")).collect()
    )
    offsets, next_rank = [], 1
    for slice_id, first_position, row_count in sorted(slice_stats):
        offsets.append((slice_id, next_rank - first_position))
        next_rank += row_count
    lookup = create_summary_df(
        df.sparkSession, offsets, {_SLICE: "int", "_shift": "bigint"}
    )
    rank = F.col("_position") + F.col("_shift")
    return numbered.join(F.broadcast(lookup), _SLICE).select(
        rank.alias(rank_column), *df.columns
    )


def _with_window_aggregates(
    df: DataFrame, aggregate: Aggregate, window: WindowSpec, values: Values
) -> DataFrame:
    return df.withColumns(
        {name: aggregate(value).over(window) for name, value in values.items()}
    )


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _add_carry(sum_column: str, carry_column: str) -> Column:
    return F.col(sum_column) + F.zeroifnull(carry_column)
