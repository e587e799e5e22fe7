"""Prepare the Spark session and input documents for Python tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators.sizes import repartition_if_small
from tapehouse.session import make_importable_in_tasks

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Make the operators importable in tasks and cap the Arrow batch size unless already set.

    Several copies of each batch are held off-heap, where Spark cannot spill them.
    """
    make_importable_in_tasks(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with empty strings, preserving its name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Prepare the session and select ``doc_id`` and ``text``, with null text as an empty string.

    Small inputs are repartitioned so that Python tasks use every core.
    """
    prepare_session(docs.sparkSession)
    return repartition_if_small(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    )
