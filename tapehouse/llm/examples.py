"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.tasks import prepare_session, text_or_empty
from tapehouse.operators.keyed import first_per_key
from tapehouse.sources.scratch import materialize

MAX_EXAMPLES = 20_000


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic one-third evaluation split."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash and materialize ``(draw, text, label)``.

    Labels other than 0 and 1 and labels for unknown documents are ignored. A document with both
    labels is labelled 1. Texts are deduplicated, with null treated as empty. ``draw`` is a hash of
    the text that can be used to shuffle or split the examples.
    """
    prepare_session(docs.sparkSession)
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("double").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        docs.select("doc_id", text_or_empty())
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64("text").alias("draw"), "doc_id", "text", "label")
    )
    return materialize(first_per_key(examples, ["draw"], ["doc_id"]).drop("doc_id"))
