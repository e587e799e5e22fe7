"""Named queries, each running one operator over a full table in an input folder.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``pages`` (page_id, url, html), each as ``<name>.parquet``. Large outputs such
as token ids and texts are reported as digests so that two runs can be compared row by row.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.bm25 import Bm25, read_index, write_index
from tapehouse.llm.examples import is_held_out, sample_labelled_examples
from tapehouse.llm.html_extraction import extract_main_text
from tapehouse.llm.jaccard_join import JaccardJoin
from tapehouse.llm.packing import split_into_pieces, pack_pieces, compute_shard_count
from tapehouse.llm.quality_classifier import train_quality_model
from tapehouse.llm.quality_rules import evaluate_quality
from tapehouse.llm.sentence_pieces import encode_pieces
from tapehouse.llm.substring_dedup import remove_spans, find_duplicate_spans
from tapehouse.llm.tasks import select_id_and_text
from tapehouse.llm.token_store import read_token_store, write_token_store
from tapehouse.llm.tokenizing import DocumentEncoder
from tapehouse.llm.toxicity import train_toxicity_model
from tapehouse.llm.words import normalize_whitespace
from tapehouse.sources.scratch import new_scratch_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_END_ID = 2
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


def packing_encoder() -> DocumentEncoder:
    """Load the encoder that tokenizes documents for sequence packing."""
    return DocumentEncoder.from_file(tokenizer_path(WORD_TOKENIZER), PACKING_END_ID)


def training_examples(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Sample classifier training examples for ``label``, excluding held-out documents."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(F.col("doc_id")))
    return sample_labelled_examples(
        read_table(spark, folder, "documents"), labels, label
    )


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model_path = tokenizer_path(PIECE_MODEL)
    return encode_pieces(
        read_table(spark, folder, "documents"), model_path, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in a training sequence and a checksum of its ids."""
    docs = read_table(spark, folder, "documents")
    return pack_pieces(
        _with_checksum(split_into_pieces(docs, packing_encoder())),
        compute_shard_count(docs),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and remaining-text digests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_spans(docs, find_duplicate_spans(docs)).select(
        "document.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def token_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new token store and read back each document's position and checksum."""
    encoder = DocumentEncoder.from_file(tokenizer_path(WORD_TOKENIZER), STORE_END_ID)
    store_path = new_scratch_path(spark)
    write_token_store(read_table(spark, folder, "documents"), encoder, store_path)
    return _with_checksum(read_token_store(spark, store_path))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of being labelled as high quality."""
    model = train_quality_model(training_examples(spark, folder, "quality"))
    texts = select_id_and_text(read_table(spark, folder, "documents"))
    return _apply_threshold(
        texts.withColumn("score", model.score("text")), QUALITY_THRESHOLD
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, folder, "documents")
    return JaccardJoin(shingle_words=4, percent=85).components(docs)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, removing menus, ads and other boilerplate."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated probability of being labelled as toxic."""
    model = train_toxicity_model(training_examples(spark, folder, "toxic"))
    return _apply_threshold(
        model.score(read_table(spark, folder, "documents")), TOXICITY_THRESHOLD
    )


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 50th document, using its full text as the query."""
    docs = read_table(spark, folder, "documents")
    index_path = new_scratch_path(spark)
    write_index(docs, index_path)
    queries = docs.filter(docs.doc_id % QUERY_SAMPLE_INTERVAL == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    return Bm25().search(read_index(spark, index_path), queries)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
