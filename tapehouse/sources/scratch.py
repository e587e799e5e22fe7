"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapehouse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet compression codec for stored tables and string-heavy intermediate results.
DENSE_CODEC = "zstd"

_application_folder = cache(files.application_folder)
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, cleaned up when the application or ``scratch_block`` ends."""
    parent = _block_folder.get() or _application_folder(spark, get_shared_folder(spark))
    return f"{parent}/{uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on success. Intended for frequently repeated work."""
    with files.work_folder(
        spark, _application_folder(spark, get_shared_folder(spark))
    ) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each query in the block finishes.

    Otherwise the files remain until garbage collection, and disk usage accumulates across steps.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``df`` to scratch and read it back, using ``spark`` if given, to truncate its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a multi-step job's result and delete its intermediate and shuffle files."""
    path = new_scratch_path(spark)
    with scratch_block(spark), short_lived_shuffles(spark):
        df = job()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_summary_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small run summary DataFrame, using Arrow to avoid starting Python workers."""
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(columns)})
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return spark.createDataFrame(table, schema)
