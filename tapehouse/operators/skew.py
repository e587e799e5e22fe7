"""Hot key detection and salted joins for skewed data.

Sampling only affects how work is partitioned. Every row is processed regardless of the sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators.sizes import fits_broadcast
from tapehouse.sources.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.tapehouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_TASK = 200
# Several splits can hash to one task, so each is only a fraction of a task's rows.
_SPLITS_PER_TASK = 3

SPLITS_COLUMN = "_splits"
_KEY_HASH = "_key_hash"

_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


@dataclass(frozen=True)
class HotKeys:
    """A materialized table mapping each hot key's hash to its split count."""

    keys: Sequence[str]
    table: DataFrame
    total_splits: int

    def with_splits(self, df: DataFrame) -> DataFrame:
        """Add ``SPLITS_COLUMN``, the split count for each row's key (1 unless the key is hot).

        Spark knows the hot key table's size and broadcasts it if it is small. Otherwise this is a
        plain shuffle join, whose skewed partitions are split by adaptive query execution (AQE).
        """
        joined = df.withColumn(_KEY_HASH, F.xxhash64(*self.keys)).join(
            self.table, _KEY_HASH, "left"
        )
        return joined.withColumn(
            SPLITS_COLUMN, F.coalesce(SPLITS_COLUMN, F.lit(1))
        ).drop(_KEY_HASH)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Sample ``df`` to find keys, including null, with more rows than ``get_rows_per_task``."""
    rows_per_task = get_rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    estimated_tasks = F.col("count") / (rows_per_task * fraction)
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias(_KEY_HASH))
        .count()
        .filter(estimated_tasks > 1)
        .select(
            _KEY_HASH,
            F.ceil(_SPLITS_PER_TASK * estimated_tasks).cast("int").alias(SPLITS_COLUMN),
        )
    )
    if hot_keys.isEmpty():
        return None
    # Materialize so both sides of a join see the same hot keys; resampling could change them.
    table = materialize(hot_keys)
    return HotKeys(keys, table, table.agg(F.sum(SPLITS_COLUMN)).first()[0] or 1)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, spreading the hot keys of ``df`` across tasks.

    No salting is needed if the lookup is small enough to broadcast. Otherwise rows with a hot key
    are salted by their ``spread_by`` column, which is deterministic across task retries, and only
    the matching lookup rows are replicated. AQE also splits hot keys, but only when both sides come
    directly from a shuffle, which an aggregated lookup does not.

    ``sample`` is an optional cheaper DataFrame to detect hot keys in, such as the table that ``df``
    was derived from.
    """
    if how not in _SALTABLE_JOINS:
        raise ValueError(f"a {how} join would repeat the replicated lookup rows")
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(f"both sides must have the same types in {keys} to hash alike")

    sample = df if sample is None else sample
    hot_keys = None if fits_broadcast(lookup) else find_hot_keys(sample, keys)
    if hot_keys is None:
        return df.join(lookup, list(keys), how)
    all_salts = F.explode(F.sequence(F.lit(0), F.col(SPLITS_COLUMN) - 1))
    salted = hot_keys.with_splits(df).withColumn(
        "_salt", F.pmod(F.hash(spread_by), F.col(SPLITS_COLUMN))
    )
    replicated = hot_keys.with_splits(lookup).withColumn("_salt", all_salts)
    return (
        salted.drop(SPLITS_COLUMN)
        .join(replicated.drop(SPLITS_COLUMN), [*keys, "_salt"], how)
        .drop("_salt")
    )


def grid_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: tuple[str, str],
) -> DataFrame:
    """Inner join two large DataFrames, salting each key according to its output row count.

    Each hot key is split over a two-dimensional grid. Each side is salted along one axis by its
    ``spread_by`` column and replicated along the other. The grid dimensions are proportional to the
    sides' row counts, which minimises replication.
    """
    left_keys = left.select(*keys, F.lit(True).alias("is_left"))
    all_keys = left_keys.union(right.select(*keys, F.lit(False)))
    counts = all_keys.groupBy(*keys).agg(
        F.count_if("is_left").alias("lefts"),
        F.count_if(~F.col("is_left")).alias("rights"),
    )
    rows_per_task = get_rows_per_task(left.sparkSession)
    rows_per_key = F.greatest(
        F.col("lefts").cast("double") * F.col("rights"), "lefts", "rights"
    )
    hot_keys = counts.filter(rows_per_key > rows_per_task)
    if hot_keys.isEmpty():
        return left.join(right, list(keys))

    num_cells = _SPLITS_PER_TASK * rows_per_key / rows_per_task
    ratio = F.greatest("lefts", F.lit(1)) / F.greatest("rights", F.lit(1))
    height = F.ceil(F.least(F.sqrt(num_cells * ratio), num_cells))
    grid_sizes = materialize(
        hot_keys.select(
            *keys, height.alias("_row"), F.ceil(num_cells / height).alias("_col")
        )
    )

    def add_salts(
        df: DataFrame, salt_by: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        axis_sizes = {
            axis: F.coalesce(axis, F.lit(1)) for axis in (salt_axis, replica_axis)
        }
        salted = df.join(grid_sizes, list(keys), "left").withColumn(
            salt_axis, F.pmod(F.hash(salt_by), axis_sizes[salt_axis])
        )
        return salted.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), axis_sizes[replica_axis] - 1))
        )

    salted_left = add_salts(left, spread_by[0], "_row", "_col")
    salted_right = add_salts(right, spread_by[1], "_col", "_row")
    return salted_left.join(salted_right, [*keys, "_row", "_col"]).drop("_row", "_col")
