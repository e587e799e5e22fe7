"""Write streams to warehouse tables with exactly-once semantics."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.keyed import join_null_safe
from tapehouse.sources import files
from tapehouse.sources.scratch import materialize, scratch_block
from tapehouse.sources.table import Table
from tapehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BATCHES_PER_COMPACTION = 100


def run_available_batches(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Apply all unprocessed micro-batches of the stream called ``name``, then return.

    Spark replays the last batch after an interruption, so ``apply_batch`` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_block(warehouse.spark):
            apply_batch(batch_df, batch_id)
        log.info("Applied batch %d to %s", batch_id, name)

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", warehouse.checkpoint_path(name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_stream_into_table(
    warehouse: Warehouse,
    table: Table,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``run_available_batches`` for a table that relies on batch IDs from one checkpoint.

    A marker file records the ID of the query that owns the table. A query with a new checkpoint is
    rejected, because its batch IDs would restart at 0 and be treated as already applied.
    """
    name = table.spec.name
    markers_dir = f"{table.path}.streams"

    def ensure_table_ownership() -> None:
        metadata = files.read_text(
            table.spark, f"{warehouse.checkpoint_path(name)}/metadata"
        )
        marker_path = f"{markers_dir}/{json.loads(metadata)['id']}"
        if not files.exists(table.spark, marker_path):
            if table.exists():
                raise RuntimeError(
                    f"the checkpoint of {name} is not the one that filled its table"
                )
            files.create_text_file(table.spark, marker_path)

    def apply_if_owner(batch_df: DataFrame, batch_id: int) -> None:
        ensure_table_ownership()
        apply_batch(batch_df, batch_id)

    run_available_batches(warehouse, name, stream, apply_if_owner, output_mode)
    # Record ownership even if no batch ran, since the table may be written before the first one.
    ensure_table_ownership()


def is_compaction_due(batch_id: int) -> bool:
    """Return whether this batch should run the periodic full-table compaction."""
    return (batch_id + 1) % BATCHES_PER_COMPACTION == 0


def upsert_totals(
    warehouse: Warehouse,
    table: Table,
    totals_df: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a streaming aggregation into a table versioned by ``batch_id``.

    Each batch applies ``finalize`` to its updated totals and appends them. Periodic compaction
    removes superseded rows. The state store holds cumulative totals, so replays are idempotent.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # The joins rely on adaptive query execution, which a stateful query's own session disables.
        output_df = finalize(materialize(updates_df, warehouse.spark))
        table.append(output_df.withColumn("batch_id", F.lit(batch_id)))
        if is_compaction_due(batch_id):
            table.merge(table.read())

    run_stream_into_table(warehouse, table, totals_df, upsert_batch, "update")


def is_batch_applied(table: Table, batch_id: int) -> bool:
    """Return whether this batch was applied, based on the ``batch_id`` that last updated each row.

    Only the files written by the latest batch are read; the rest are skipped using file statistics.
    """
    if not table.exists():
        return False
    recent_df = table.read().filter(F.col("batch_id") >= batch_id)
    max_batch_id = recent_df.agg(F.max("batch_id")).first()[0]
    if max_batch_id is not None and max_batch_id > batch_id:
        raise RuntimeError(f"the checkpoint of {table.spec.name} is behind its table")
    return max_batch_id == batch_id


@dataclass(frozen=True)
class IncrementalAggregator:
    """A ``foreachBatch`` handler that merges each batch's partial aggregates into a table.

    For results keyed by time, a state store without a watermark would hold all history on the
    executors. The table holds the state instead, and ``is_batch_applied`` detects replayed batches.

    ``summarize`` reduces a batch to partial aggregates, and ``combine`` merges those with existing
    rows to produce table rows. ``neighbours(table, summary)`` selects the existing rows to combine
    and replace; by default, those with the same key.
    """

    table: Table
    summarize: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    neighbours: Callable[[Table, DataFrame], DataFrame] | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self.table, batch_id):
            return
        partials_df = self.summarize(batch_df)
        superseded_df = None
        if self.table.exists():
            summary_df = materialize(partials_df)
            if self.neighbours:
                affected_df = superseded_df = materialize(
                    self.neighbours(self.table, summary_df)
                )
            else:
                existing_df = self.table.read(near=summary_df)
                key_cols = self.table.spec.key
                affected_df = join_null_safe(
                    existing_df, summary_df.select(*key_cols), key_cols, "left_semi"
                )
            partials_df = affected_df.select(*summary_df.columns).unionByName(
                summary_df
            )
        self.table.merge(
            self.combine(partials_df).withColumn("batch_id", F.lit(batch_id)),
            superseded_df,
        )
