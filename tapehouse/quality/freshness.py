"""Source freshness checks: the time since each raw table last received a row."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.times import seconds_between, time_literal
from tapehouse.operators.keyed import union_all
from tapehouse.sources.inputs import RawTables
from tapehouse.sources.schemas import RAW_TABLES

WARN_AFTER = timedelta(days=1)
ERROR_AFTER = timedelta(days=2)


def check_freshness(
    df: DataFrame,
    column: str,
    now: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return one row with the latest timestamp in ``column``, its age and a freshness status.

    The status is 'error' if the column has no timestamps.
    """
    age = seconds_between(F.col("newest_at"), time_literal(now))
    status = (
        F.when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    latest = df.agg(F.max(column).alias("newest_at"))
    return latest.withColumns({"age_seconds": age, "status": status})


def raw_table_freshness(raw: RawTables, now: datetime) -> DataFrame:
    """Run ``check_freshness`` on each raw table's time column."""
    return union_all(
        check_freshness(raw.read(spec), spec.time_column, now).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, spec in RAW_TABLES.items()
    )
