"""Exact BM25 top-k search over an inverted index that is sharded by document.

Document frequencies and the mean document length are computed over the whole corpus, so scores do
not depend on sharding and per-shard top hits merge exactly. Shards are searched in waves of
increasing size. Each wave uses the k-th best scores from earlier waves as its thresholds, so
pruning improves as the corpus grows and few hits are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.llm.arrays import (
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from tapehouse.llm.block_max_wand import (
    MAX_SHARD_DOCUMENTS,
    Postings,
    Queries,
    ShardSearcher,
)
from tapehouse.llm.tasks import select_id_and_text
from tapehouse.operators.skew import skew_join
from tapehouse.sources.scratch import materialize, create_summary_df

POSTINGS_PER_SHARD = 2_500_000
TERMS_PER_QUERY_BLOCK = 500_000

_WAVE_GROWTH = 4

_SHARD_SCHEMA = (
    "level int, n_documents bigint, n_words bigint, doc_ids array<bigint>, "
    "lengths array<bigint>, terms array<bigint>, list_sizes array<bigint>, "
    "documents binary, frequencies binary"
)
_PACKED_TYPES = {"documents": "<u2", "frequencies": "<i4"}
_HIT_COLUMNS = {"query_id": "bigint", "doc_id": "bigint", "score": "double"}


def write_index(
    docs: DataFrame, path: str, postings_per_shard: int = POSTINGS_PER_SHARD
) -> None:
    """Index full texts within each partition (no shuffle) and write one Parquet file per shard.

    Null or empty texts count as documents but never match a query. Duplicate rows are indexed
    separately, and rows with a null ``doc_id`` are dropped.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for postings in _build_postings(batches):
            if sum(
                len(part.doc_ids) for part in [*buffer, postings]
            ) > MAX_SHARD_DOCUMENTS or (
                sum(len(part.documents) for part in buffer) >= postings_per_shard
            ):
                yield _serialize_shard(Postings.merged(buffer))
                buffer = []
            buffer.append(postings)
        if buffer:
            yield _serialize_shard(Postings.merged(buffer))

    shards = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .mapInArrow(build_shards, _SHARD_SCHEMA)
    )
    writer = shards.write.options(
        **{"maxRecordsPerFile": 1, "parquet.enable.dictionary": False}
    )
    writer.parquet(path, partitionBy="level")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by ``write_index``, with one row per shard."""
    return spark.read.schema(_SHARD_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Bm25:
    """BM25 over a query's distinct terms, with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``."""

    k: int = 10
    k1: float = 1.2
    b: float = 0.75
    terms_per_block: int = TERMS_PER_QUERY_BLOCK

    def search(self, index: DataFrame, queries: DataFrame) -> DataFrame:
        """Return the top ``k`` hits per ``(query_id, text)`` as ``(query_id, rank, doc_id, score)``.

        ``index`` is the output of ``read_index``. Scores are rounded to six decimals, and ties are
        broken by ascending ``doc_id``. A hit must share a term with the query, so null or empty
        queries return nothing. Rows with the same ``query_id`` are combined into one query, and
        rows with a null id are ignored.
        """
        totals = index.agg(F.count("*"), F.sum("n_documents"), F.sum("n_words"))
        num_shards, num_docs, num_words = (total or 1 for total in totals.first())
        query_weights = materialize(
            _compute_query_term_weights(index, queries, num_docs)
        )
        num_terms = query_weights.agg(F.sum(F.size("terms"))).first()[0] or 1
        num_blocks = math.ceil(num_terms / self.terms_per_block)

        max_level = int(math.log(num_shards, _WAVE_GROWTH))
        top_hits = create_summary_df(
            index.sparkSession, [], {**_HIT_COLUMNS, "rank": "int"}
        )
        for level in range(max_level, -1, -1):
            shards = index.filter(F.least("level", F.lit(max_level)) == level)
            hits = self._search_wave(
                shards,
                self._blocks(query_weights, top_hits, num_blocks),
                num_words / num_docs,
            )
            top_hits = materialize(self._ranked(hits.union(top_hits.drop("rank"))))
        return top_hits.select("query_id", "rank", "doc_id", "score")

    def _blocks(
        self, query_weights: DataFrame, top_hits: DataFrame, num_blocks: int
    ) -> DataFrame:
        """Attach each query's score threshold and group the queries into rows of bounded size."""
        thresholds = top_hits.filter(F.col("rank") == self.k).select(
            "query_id", "score"
        )
        query = F.struct(
            "query_id", "terms", "weights", F.zeroifnull("score").alias("threshold")
        )
        return materialize(
            query_weights.join(thresholds, "query_id", "left")
            .groupBy(F.pmod(F.xxhash64("query_id"), num_blocks).alias("block"))
            .agg(F.collect_list(query).alias("queries"))
        ).coalesce(num_blocks)

    def _search_wave(
        self, shards: DataFrame, query_blocks: DataFrame, avg_doc_length: float
    ) -> DataFrame:
        """Search each shard with each query block, using a cross join without a broadcast."""
        tiles = shards.filter("n_words > 0").join(
            query_blocks.hint("shuffle_replicate_nl")
        )
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _HIT_COLUMNS.items()
        )
        return tiles.mapInArrow(partial(self._search_tiles, avg_doc_length), schema)

    def _search_tiles(
        self, avg_doc_length: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch.to_struct_array()):
            searcher = ShardSearcher(
                _deserialize_shard(tile), avg_doc_length, self.k1, self.b
            )
            query_ids, terms, weights, thresholds = tile["queries"].values.flatten()
            queries = Queries(*unpack_list_array(terms), unpack_list_array(weights)[1])
            hits = list(searcher.top_hits(queries, self.k, thresholds.to_numpy()))
            doc_ids, scores = map(np.concatenate, zip(*hits))
            hit_query_ids = np.repeat(
                query_ids.to_numpy(), [len(ids) for ids, _ in hits]
            )
            yield pa.record_batch(
                [hit_query_ids, doc_ids, scores], names=list(_HIT_COLUMNS)
            )

    def _ranked(self, hits: DataFrame) -> DataFrame:
        """Keep each query's top ``k`` hits. Spark applies the limit per task before the shuffle."""
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
        )
        return hits.withColumn("rank", rank).filter(F.col("rank") <= self.k)


def _compute_query_term_weights(
    index: DataFrame, queries: DataFrame, num_docs: int
) -> DataFrame:
    """Return each query's indexed terms and corpus-wide IDFs as ``(query_id, terms, weights)``."""

    def extract_query_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in _build_postings(batches):
            terms = np.repeat(postings.terms, postings.list_sizes)
            yield pa.record_batch(
                {"query_id": postings.doc_ids[postings.documents], "term": terms}
            )

    query_texts = select_id_and_text(
        queries.select(F.col("query_id").alias("doc_id"), "text")
    )
    query_terms = query_texts.filter("doc_id IS NOT NULL").mapInArrow(
        extract_query_terms, "query_id bigint, term bigint"
    )
    doc_freq = F.sum("list_sizes")
    idf_weights = (
        index.select(F.inline(F.arrays_zip("terms", "list_sizes")))
        .groupBy(F.col("terms").alias("term"))
        .agg(F.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight"))
    )
    return (
        skew_join(
            materialize(query_terms),
            idf_weights,
            ["term"],
            "inner",
            spread_by="query_id",
        )
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_set(F.struct("term", "weight"))).alias("known"))
        .selectExpr("query_id", "known.term AS terms", "known.weight AS weights")
    )


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
    for batch in rebatch_by_text_size(batches):
        for start in range(0, batch.num_rows, MAX_SHARD_DOCUMENTS):
            rows = batch.slice(start, MAX_SHARD_DOCUMENTS)
            yield Postings.of(rows["doc_id"].to_numpy(), rows["text"])


def _serialize_shard(shard: Postings) -> pa.RecordBatch:
    """Serialize a shard to one row, sampling its ``level`` from a seeded geometric distribution."""
    rng = np.random.default_rng(shard.doc_ids[:1].view(np.uint64))
    row = {
        "level": rng.geometric(1 - 1 / _WAVE_GROWTH, size=1).astype(np.int32) - 1,
        "n_documents": [len(shard.doc_ids)],
        "n_words": [int(shard.lengths.sum())],
    }
    for name, values in shard._asdict().items():
        if name in _PACKED_TYPES:
            row[name] = [values.astype(_PACKED_TYPES[name]).tobytes()]
        else:
            row[name] = to_list_array(lengths_to_offsets([len(values)]), values)
    return pa.record_batch(row)


def _deserialize_shard(row: pa.StructScalar) -> Postings:
    def read_column(name: str) -> np.ndarray:
        if name in _PACKED_TYPES:
            return np.frombuffer(row[name].as_buffer(), _PACKED_TYPES[name])
        return row[name].values.to_numpy()

    return Postings(*map(read_column, Postings._fields))
