"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory containing
``documents`` and ``labels``. Each stage consumes the full output of the previous one, and all but
the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.jaccard_join import JaccardJoin
from tapehouse.llm.packing import split_into_pieces, pack_pieces, compute_shard_count
from tapehouse.llm.quality_classifier import train_quality_model
from tapehouse.llm.quality_rules import filter_by_quality
from tapehouse.llm.queries import (
    QUALITY_THRESHOLD,
    packing_encoder,
    read_table,
    training_examples,
)
from tapehouse.llm.substring_dedup import remove_spans, find_duplicate_spans
from tapehouse.sources.scratch import materialize, short_lived_shuffles


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers by language and source."""
    return filter_by_quality(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below the quality threshold. Without labels, none are dropped.

    The classifier is trained on the unfiltered documents in ``sf_dir``, because the previous stage
    removes almost all negative examples.
    """
    model = train_quality_model(training_examples(spark, sf_dir, "quality"))
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return JaccardJoin(shingle_words=5, percent=80).keep_first(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that occur in an earlier document. No rows are dropped."""
    overrides = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    columns = (
        overrides.get(name, F.col("document")[name]).alias(name)
        for name in docs.columns
    )
    return remove_spans(docs, find_duplicate_spans(docs)).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and pack them into 4,096-token sequences."""
    packed = pack_pieces(
        split_into_pieces(docs, packing_encoder()), compute_shard_count(docs)
    )
    piece_columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
    )
    return packed.select(*piece_columns, "sequence_id", "offset", "ids")


STAGES = [
    ("quality_rules", drop_outliers),
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
