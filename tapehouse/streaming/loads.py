"""Streaming versions of the raw table loads.

The batch loads insert only new keys, so they are idempotent and need no state beyond the target
table. Files must land in arrival order for the first version of each row to be the one retained.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tapehouse.ingest import feeds
from tapehouse.ingest.prices import ingest_prices
from tapehouse.operators.sizes import repartition_if_small
from tapehouse.sources.schemas import RAW_DAILY_PRICES
from tapehouse.sources.spec import RawTableSpec
from tapehouse.sources.warehouse import Warehouse
from tapehouse.streaming.runner import run_available_batches


def ingest_new_payloads(
    warehouse: Warehouse, payloads: DataFrame, loaded_at: datetime
) -> None:
    """Archive and load new files from a stream of vendor responses, recording rejections."""

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_prices(warehouse, repartition_if_small(batch_df), loaded_at)

    run_available_batches(warehouse, RAW_DAILY_PRICES.name, payloads, ingest_batch)


def load_new_lines(
    warehouse: Warehouse, target: RawTableSpec, feed: DataFrame, loaded_at: datetime
) -> None:
    """Load new files from a streaming feed into its raw table, quarantining invalid lines."""

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        feeds.load_feed(warehouse, target, batch_df, loaded_at)

    run_available_batches(warehouse, target.name, feed, load_batch)
