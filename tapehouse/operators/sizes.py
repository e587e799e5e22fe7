"""Helpers for choosing a query plan from Spark's size estimates, before any data is read."""

from pyspark.sql import DataFrame, SparkSession

# Below this many stored bytes per core, a table may have fewer row groups than there are cores.
_BYTES_PER_CORE = 32 * 1024**2


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes and ignoring filter selectivity."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is small. Use for rows that are costly to parse."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) < num_cores * _BYTES_PER_CORE
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df
