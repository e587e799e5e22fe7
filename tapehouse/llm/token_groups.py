"""Token-group matrix for exact set similarity search (Li, Yu and Koudas, VLDB 2021).

Similar sets are grouped together, and the matrix stores the union of each group's tokens. A query's
overlap with any member is at most its overlap with that union, which gives an upper bound on its
similarity to the whole group. Groups whose bound is below the threshold are pruned, and the rest
are compared member by member.

A set is ``(set_id, size, tokens)``, where ``tokens`` may omit tokens that are unique to the set.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.kernels import label_connected_components
from tapehouse.llm.arrays import unpack_list_array, offsets_to_row_indices
from tapehouse.operators.skew import skew_join
from tapehouse.sources.scratch import materialize

# Target size, in sets or tokens, of a group's member blocks and query blocks ("lanes").
SETS_PER_BLOCK = 256
_TOKENS_PER_BLOCK = 250_000
_TOKENS_PER_PRODUCT = 8_192

_EDGE_SCHEMA = "a bigint, b bigint, similarity double"


def build_group_blocks(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Split the sets in each ``group`` into blocks.

    Returns ``(group, population, blocks, block, members, smallest, union)``.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("population"), _parts(sets_per_block).alias("blocks")
    )
    return (
        skew_join(
            members, materialize(group_sizes), ["group"], "inner", spread_by="set_id"
        )
        .groupBy("group", "population", "blocks", _hash_bucket("blocks").alias("block"))
        .agg(_collect_sets().alias("members"), F.min("size").alias("smallest"))
        .withColumn(
            "union", F.sort_array(F.array_distinct(F.flatten("members.tokens")))
        )
    )


def probe_groups(
    matrix: DataFrame,
    queries: DataFrame,
    percent: int,
    sets_per_block: int,
    spanning: bool,
) -> DataFrame:
    """Return edges ``(a, b, similarity)`` between each query and similar members of its ``group``.

    Each pair of a query block and a member block gets its own row, which distributes large groups
    across many tasks. With ``spanning``, each row emits only a spanning forest of its matches, with
    null similarities, instead of an edge for every matching pair.
    """
    query_block_counts = queries.groupBy("group").agg(
        _parts(sets_per_block).alias("lanes")
    )
    # Set rows are wide. Joining to a materialized table lets AQE split a group by size in bytes.
    block_counts = materialize(
        query_block_counts.join(matrix.select("group", "blocks").distinct(), "group")
    )
    query_blocks = (
        skew_join(queries, block_counts, ["group"], "inner", spread_by="set_id")
        .groupBy("group", "blocks", _hash_bucket("lanes").alias("lane"))
        .agg(_collect_sets().alias("queries"))
        .select("group", "lane", "queries", _explode_buckets("blocks").alias("block"))
    )
    member_blocks = skew_join(
        matrix, block_counts.drop("blocks"), ["group"], "inner", spread_by="block"
    )
    block_pairs = member_blocks.withColumn("lane", _explode_buckets("lanes")).join(
        query_blocks, ["group", "block", "lane"]
    )

    def is_candidate(query: Column) -> Column:
        overlap = F.size(F.array_intersect("union", query["tokens"]))
        min_union_size = query["size"] + F.greatest("smallest", overlap) - overlap
        return 100 * overlap >= percent * min_union_size

    candidates = block_pairs.select(
        F.filter("queries", is_candidate).alias("queries"), "members", "union"
    )
    return candidates.mapInArrow(
        partial(_compare_blocks, percent, spanning), _EDGE_SCHEMA
    )


def _parts(sets_per_block: int) -> Column:
    total_tokens = F.sum(F.size("tokens"))
    return F.ceil(
        F.greatest(F.count("*") / sets_per_block, total_tokens / _TOKENS_PER_BLOCK)
    )


def _hash_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id", "group"), num_buckets_col)


def _explode_buckets(num_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col) - 1))


def _collect_sets() -> Column:
    return F.collect_list(F.struct("set_id", "size", "tokens"))


def _compare_blocks(
    percent: int, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, members, token_union in zip(
            batch["queries"], batch["members"], batch["union"]
        ):
            if len(queries):
                edges = _find_similar_pairs(
                    queries.values,
                    members.values,
                    token_union.values.to_numpy(),
                    percent,
                )
                yield _to_spanning_forest(edges) if spanning else edges


def _find_similar_pairs(
    queries: pa.StructArray,
    members: pa.StructArray,
    token_union: np.ndarray,
    percent: int,
) -> pa.RecordBatch:
    """Find pairs that meet the Jaccard threshold, using chunked incidence matrix products."""
    intersection_sizes = np.zeros((len(queries), len(members)), np.int64)
    for left, right in zip(
        _iter_incidence_chunks(queries, token_union),
        _iter_incidence_chunks(members, token_union),
    ):
        intersection_sizes += (left @ right.T).astype(np.int64)
    union_sizes = (
        queries.field("size").to_numpy()[:, None]
        + members.field("size").to_numpy()
        - intersection_sizes
    )
    rows, columns = np.nonzero(100 * intersection_sizes >= percent * union_sizes)
    a = queries.field("set_id").to_numpy()[rows]
    b = members.field("set_id").to_numpy()[columns]
    similarity = intersection_sizes[rows, columns] / union_sizes[rows, columns]
    edge_cols = {"a": np.minimum(a, b), "b": np.maximum(a, b), "similarity": similarity}
    return pa.record_batch({name: values[a != b] for name, values in edge_cols.items()})


def _iter_incidence_chunks(
    sets: pa.StructArray, token_union: np.ndarray
) -> Iterator[np.ndarray]:
    offsets, tokens = unpack_list_array(sets.field("tokens"))
    columns = token_union.searchsorted(tokens).clip(max=len(token_union) - 1)
    chunk_ids = np.where(
        token_union[columns] == tokens, columns // _TOKENS_PER_PRODUCT, -1
    )
    rows = offsets_to_row_indices(offsets)
    for chunk_id, start in enumerate(range(0, len(token_union), _TOKENS_PER_PRODUCT)):
        chunk = np.zeros(
            (len(sets), min(_TOKENS_PER_PRODUCT, len(token_union) - start)), np.float32
        )
        in_chunk = chunk_ids == chunk_id
        chunk[rows[in_chunk], columns[in_chunk] - start] = 1
        yield chunk


def _to_spanning_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Connect each set to the smallest set id in its connected component."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = nodes[
        label_connected_components(len(nodes), *endpoints.reshape(2, edges.num_rows))
    ]
    is_child = roots != nodes
    null_similarities = pa.nulls(int(is_child.sum()), pa.float64())
    return pa.record_batch(
        {"a": roots[is_child], "b": nodes[is_child], "similarity": null_similarities}
    )
