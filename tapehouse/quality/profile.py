"""Control totals for reconciling published data with loaded data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StructField

from tapehouse.operators.keyed import union_all

_TOTAL_TYPE = "decimal(38,4)"


def compute_control_totals(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and, if numeric, exact sum for each relation and column.

    Each relation is scanned once.
    """
    profiles = union_all(_profile_relation(name, df) for name, df in relations.items())
    column_stats = F.posexplode(F.arrays_zip("column_name", "filled", "total"))
    return profiles.select(
        "relation", "row_count", column_stats.alias("position", "own")
    ).select(
        "relation",
        "own.column_name",
        (F.col("position") + 1).alias("ordinal"),
        "row_count",
        (F.col("row_count") - F.col("own.filled")).alias("null_count"),
        "own.total",
    )


def _profile_relation(relation: str, df: DataFrame) -> DataFrame:
    """Aggregate a relation into a single row of statistics, with one array element per column."""
    return df.agg(
        F.lit(relation).alias("relation"),
        F.count("*").alias("row_count"),
        F.lit(df.columns).alias("column_name"),
        F.array(*map(F.count, df.columns)).alias("filled"),
        F.array(*map(_column_total, df.schema)).alias("total"),
    )


def _column_total(field: StructField) -> Column:
    if isinstance(field.dataType, DecimalType):
        return F.sum(field.name).cast(_TOTAL_TYPE)
    if isinstance(field.dataType, NumericType):
        # Cast first: summing the IDs of a few billion rows would overflow a bigint.
        return F.sum(F.col(field.name).cast("decimal(28,4)"))
    return F.lit(None).cast(_TOTAL_TYPE)
