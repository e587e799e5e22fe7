"""File utilities for any Hadoop-compatible file system.

There is no general-purpose delete. These helpers only remove the marker files and uniquely named
folders that they create.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the URI scheme and authority."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the paths directly under a folder, or return an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        f"{folder}/{entry.getPath().getName()}" for entry in fs.listStatus(hadoop_path)
    ]


def input_files_df(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a ``path`` column, avoiding a Py4J call per file."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    input_files = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    input_files = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(
        input_files
    )
    paths_rdd = spark._jsc.parallelize(jvm.java.util.ArrayList(input_files))
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    paths_dataset = spark._jsparkSession.createDataset(paths_rdd.rdd(), string_encoder)
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file atomically by writing and renaming a temporary file."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


@contextmanager
def unfinished_marker(spark: SparkSession, path: str) -> Iterator[None]:
    """Create an empty ``<path>.unfinished`` marker and delete it only if the block succeeds."""
    fs, marker_path = _locate(spark, f"{path}.unfinished")
    fs.create(marker_path, True).close()
    yield
    fs.delete(marker_path, False)


def is_unfinished(spark: SparkSession, path: str) -> bool:
    """Return whether an ``unfinished_marker`` block for ``path`` is running or was interrupted."""
    return exists(spark, f"{path}.unfinished")


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary folder under ``parent`` and delete it only if the block succeeds."""
    path = f"{parent}/{uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


def application_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` that is deleted when the Spark application exits."""
    path = f"{parent}/tapehouse-{uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
