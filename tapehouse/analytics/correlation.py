"""Pairwise correlation of daily stock returns within each sector.

Each pair is correlated on its common dates only, so no index or sketch can safely prune pairs.
To compare all pairs without materializing a row for each, a sector is partitioned into blocks of
stocks, and each task compares one block pair (a tile) with a few matrix products. Task memory
depends on the block size rather than the sector size, and only qualifying results are emitted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tapehouse.analytics.price_series import (
    align_to_calendar,
    collect_series,
    compute_daily_returns,
)
from tapehouse.analytics.sectors import filter_stocks_with_sector
from tapehouse.functions.kernels import (
    label_connected_components,
    pairwise_correlations,
    register_pickle_by_value,
)
from tapehouse.operators.calendar import market_calendar
from tapehouse.operators.components import connected_components
from tapehouse.operators.skew import skew_join
from tapehouse.sources.scratch import materialize

register_pickle_by_value(__name__)

# Blocks are compared in batches of this many stocks to bound the matrix size per task.
_STOCKS_PER_BATCH = 1_024


@dataclass(frozen=True)
class CorrelationConfig:
    """Thresholds for treating a pair as correlated. ``block_size`` only affects partitioning."""

    min_correlation: float = 0.8
    min_common_days: int = 60
    block_size: int = 8_192


def find_correlated_pairs(
    prices: DataFrame,
    stocks: DataFrame,
    config: CorrelationConfig = CorrelationConfig(),
) -> DataFrame:
    """Return each correlated pair, smaller symbol first, with its common days and correlation."""

    def compute_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        for left, right, common_days, correlation in _iter_correlated_pairs(
            tile, config
        ):
            yield pa.record_batch(
                {
                    "a": tile["symbol"].take(left),
                    "b": tile["symbol"].take(right),
                    "sector": tile["sector"].take(left),
                    "common_days": common_days,
                    "correlation": correlation,
                }
            )

    schema = "a string, b string, sector string, common_days bigint, correlation double"
    return (
        _group_by_block_pair(prices, stocks, config)
        .applyInArrow(compute_tile_pairs, schema)
        .withColumns({"symbol_a": F.least("a", "b"), "symbol_b": F.greatest("a", "b")})
        .select("symbol_a", "symbol_b", "sector", "common_days", "correlation")
    )


def assign_peer_groups(
    prices: DataFrame,
    stocks: DataFrame,
    config: CorrelationConfig = CorrelationConfig(),
) -> DataFrame:
    """Return each stock's connected component and degree in the correlation graph.

    Each task emits one edge per correlated stock, pointing to its component's representative within
    the tile, so a fully correlated sector costs no more than any other.
    """

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        stock_indices = labels = np.arange(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for left, right, _, _ in _iter_correlated_pairs(
            pa.concat_batches(tile.to_batches()), config
        ):
            labels = label_connected_components(
                len(tile), np.r_[left, stock_indices], np.r_[right, labels]
            )
            link_counts += np.bincount(np.r_[left, right], minlength=len(tile))
        roots = tile["symbol"].take(labels)
        return pa.table({"a": tile["symbol"], "b": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    tiles = _group_by_block_pair(prices, stocks, config)
    edges = materialize(
        tiles.applyInArrow(compute_tile_edges, "a string, b string, links bigint")
    )
    degrees = edges.groupBy(F.col("a").alias("symbol")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(edges).withColumnRenamed("node", "symbol")
    members = materialize(
        stocks.select("symbol", "sector")
        .join(degrees, "symbol", "left")
        .join(components, "symbol", "left")
        .withColumn("component", F.coalesce("component", "symbol"))
        .fillna({"links": 0})
    )
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_id"), F.count("*").alias("group_size")
    )
    joined = skew_join(members, groups, ["component"], "inner", spread_by="symbol")
    return joined.select("symbol", "sector", "group_id", "group_size", "links")


def _group_by_block_pair(
    prices: DataFrame, stocks: DataFrame, config: CorrelationConfig
) -> GroupedData:
    """Group return series so that each pair of blocks in a sector forms exactly one group."""
    series = materialize(
        compute_daily_returns(prices)
        .withColumn("move", F.rint(F.col("return_pct") * 10_000.0))
        .groupBy("symbol")
        .agg(collect_series(F.col("move")).alias("moves"))
        .filter(F.size("moves") >= config.min_common_days)
        .join(filter_stocks_with_sector(stocks), "symbol")
        # Each series is replicated to many tiles, so drop its dates to reduce shuffle size.
        .withColumn(
            "moves",
            align_to_calendar(F.col("moves"), market_calendar(prices), gap=math.nan),
        )
    )
    block_count = F.ceil(F.count("*") / config.block_size).cast("int")
    blocks_per_sector = series.groupBy("sector").agg(block_count.alias("blocks"))
    return (
        skew_join(series, blocks_per_sector, ["sector"], "inner", spread_by="symbol")
        .withColumn("block", F.pmod(F.hash("symbol"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("sector", F.least("block", "other"), F.greatest("block", "other"))
    )


def _iter_correlated_pairs(
    tile: pa.RecordBatch, config: CorrelationConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a tile's correlated pairs in batches: both row indices, common days and correlation."""
    matrix = tile["moves"].flatten().to_numpy().reshape(len(tile), -1)
    # Integers centered near zero keep the matrix products exact; correlation is shift-invariant.
    matrix = matrix - np.round(np.nanmedian(matrix, axis=1, keepdims=True))
    has_gaps = np.isnan(matrix).any(axis=1)

    def iter_batches(mask: np.ndarray) -> Iterator[np.ndarray]:
        for rows in (np.flatnonzero(mask & ~has_gaps), np.flatnonzero(mask & has_gaps)):
            for start in range(0, len(rows), _STOCKS_PER_BATCH):
                yield rows[start : start + _STOCKS_PER_BATCH]

    block = tile["block"].to_numpy()
    other_block = tile["other"].to_numpy()
    for left, right in product(
        iter_batches(block <= other_block), iter_batches(block >= other_block)
    ):
        common_days, correlation = pairwise_correlations(matrix[left], matrix[right])
        is_match = (common_days >= config.min_common_days) & (
            correlation >= config.min_correlation
        )
        if block[0] == other_block[0]:
            is_match &= left[:, None] < right
        rows, cols = np.nonzero(is_match)
        yield left[rows], right[cols], common_days[is_match], np.minimum(
            correlation[is_match], 1.0
        )
