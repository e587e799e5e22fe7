"""Named queries for end-to-end runs. Each takes a SparkSession and the input data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.defaults import LOADED_AT, MART_AS_OF
from tapehouse.ingest.feeds import load_reference_data
from tapehouse.plans.diagnosis import audit_archive, store_failing_rows
from tapehouse.plans.refresh import refresh_warehouse
from tapehouse.plans.repair import read_quarantined_rows, repair_warehouse
from tapehouse.sources.inputs import InputFolder
from tapehouse.sources.warehouse import Warehouse


def gated_refresh(
    spark: SparkSession, data_dir: str, as_of: date = MART_AS_OF
) -> DataFrame:
    """Run a refresh gated on the staging checks and return the outcome for each of the 14 models.

    Any failed staging check leaves core and the marts unchanged, because stale data is less
    harmful than incorrect data.
    """
    return refresh_warehouse(Warehouse.scratch(spark, data_dir), as_of).to_frame(spark)


def unblock_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = MART_AS_OF
) -> DataFrame:
    """Return the raw rows that must be quarantined for a refresh to pass the quality gate.

    These are the rows that fail a check, plus any rows that their removal would orphan.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.copy_from(data_dir)
    status = repair_warehouse(warehouse, as_of).status
    return read_quarantined_rows(warehouse).withColumn("run_status", F.lit(status))
