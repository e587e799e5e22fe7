"""Primary-key operations for file-based tables: deduplication, upserts and surrogate IDs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.prefilter import filter_candidates
from tapehouse.operators.sizes import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
)

# IDs are assigned independently per hash bucket, so each task numbers only a fraction of the rows.
NUM_ID_BUCKETS = 65_536

# Table-to-batch size ratio above which a Bloom filter on the batch's keys is worth building.
_PREFILTER_RATIO = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``.

    Spark applies the rank filter in every task before the shuffle, so a hot key shuffles one row
    per task and is never sorted in full.
    """
    return _top_per_key(df, keys, map(F.asc, order_by))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. See ``first_per_key``."""
    return _top_per_key(df, keys, map(F.desc, order_by))


def _top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def prefilter_stored_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the key columns of ``target``, prefiltered against ``batch`` where worthwhile.

    An outer or anti join cannot broadcast the batch, so it would shuffle every target key. If the
    batch's keys are small enough, a broadcast semi join keeps only the matching target keys. If
    they are too large to broadcast but small relative to the target, a Bloom filter is used.
    """
    target_keys = target.select(*keys)
    batch_keys = batch.select(*keys)
    if fits_broadcast(target_keys) or get_broadcast_threshold(target.sparkSession) < 0:
        return target_keys
    if fits_broadcast(batch_keys):
        return target_keys.join(F.broadcast(batch_keys), list(keys), "left_semi")
    is_small_batch = estimate_size_bytes(
        batch_keys
    ) * _PREFILTER_RATIO < estimate_size_bytes(target_keys)
    return (
        filter_candidates(target_keys, batch_keys)
        if is_small_batch and target_keys.dtypes == batch_keys.dtypes
        else target_keys
    )


def select_rows_to_insert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``batch`` whose keys are not in ``target``, deduplicated by key.

    Keeps the first row by ``order_by``; without it, rows sharing a key must be exact duplicates.
    Keys must not be null. Rerunning after appending the result returns no rows.
    """
    existing_keys = prefilter_stored_keys(target, batch, keys)

    def drop_existing(df: DataFrame) -> DataFrame:
        return df.join(existing_keys, list(keys), "left_anti")

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(df, keys, order_by) if order_by else df.distinct()

    # A broadcast anti join drops redelivered rows before any shuffle. For a shuffle join,
    # deduplicate first to avoid skew from hot keys.
    return (
        deduplicate(drop_existing(batch))
        if fits_broadcast(existing_keys)
        else drop_existing(deduplicate(batch))
    )


def merge_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``batch`` upserted, replacing matched rows and adding new ones."""
    return join_null_safe(target, batch.select(*keys), keys, "left_anti").unionByName(
        batch
    )


def with_surrogate_id(
    df: DataFrame, keys: Sequence[str], id_column: str, above: int
) -> DataFrame:
    """Assign unique, non-consecutive IDs greater than ``above`` to rows with distinct ``keys``.

    IDs depend only on the data, not its partitioning, so they are stable across task retries.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(NUM_ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return df.withColumn(
        id_column, (row_number - 1) * NUM_ID_BUCKETS + bucket + (above + 1)
    )


def highest_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum ID, floored at 0, so that any greater ID is unused and positive."""
    return max(df.agg(F.max(id_column)).first()[0] or 0, 0)
