"""Tests for table merges, crash recovery, adopted input files, and scratch storage."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapehouse.session import run_concurrently
from tapehouse.sources import files
from tapehouse.sources.schemas import RAW_STOCKS
from tapehouse.sources.scratch import materialize, scratch_block, get_shared_folder
from tapehouse.sources.spec import SINGLE_PARTITION, TableSpec, by_month
from tapehouse.sources.table import Table
from tapehouse.sources.warehouse import Warehouse, open_raw_tables
from tests.builders import make_dataframe, write_input_file, store
from tests.faults import stopped_at

NOTES = TableSpec(
    layer="test",
    name="notes",
    columns={"key": "string", "written": "date", "note": "string"},
    key=("key",),
    partitioning=by_month("written"),
)
EXISTING_ROWS = [
    ("a", "2024-01-05", "old"),
    ("b", "2024-01-06", "old"),
    ("c", "2024-02-01", "old"),
    (None, None, "old"),
]
BATCH = [
    ("a", "2024-01-05", "new"),
    ("d", "2024-02-09", "new"),
    ("e", "2024-03-01", "new"),
]
MERGED = ["None old", "a new", "b old", "c old", "d new", "e new"]


@pytest.fixture
def notes(warehouse) -> Table:
    store(warehouse, NOTES, EXISTING_ROWS)
    return warehouse.table(NOTES)


def content(table: Table) -> list[str]:
    return sorted(f"{row.key} {row.note}" for row in table.read().collect())


def list_data_files(table: Table, month: int) -> set[Path]:
    return set(Path(table.path).glob(f"month={month}/*.parquet"))


def test_missing_table_reads_as_empty(warehouse):
    df = warehouse.read(NOTES)
    assert df.dtypes == list(NOTES.columns.items())
    assert df.isEmpty() and not warehouse.has(NOTES)


def test_read_near_prunes_other_partitions(spark, notes):
    filter_df = make_dataframe(spark, NOTES, [("x", "2024-02-20"), ("y", None)])
    assert {row.key for row in notes.read(near=filter_df).collect()} == {"c", None}


def test_read_since_prunes_earlier_partitions(spark, notes):
    result_df = notes.read_since(
        make_dataframe(spark, NOTES, [("x", "2024-02-20"), ("y", "2024-06-01")])
    )
    assert [row.key for row in result_df.collect()] == ["c"]


def test_latest_date_skips_emptied_partition(spark, notes):
    assert notes.latest_date() == date(2024, 2, 1)
    notes.merge(
        make_dataframe(spark, NOTES, []), retired=make_dataframe(spark, NOTES, [("c",)])
    )
    assert notes.latest_date() == date(2024, 1, 6)


def test_write_parallelism_scales_with_partition_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "string(id) AS key",
        "IF(id % 100 = 0, DATE '2024-01-31', DATE '2024-02-01') AS written",
        "'note' AS note",
    )
    notes = Warehouse(session, str(tmp_path)).table(NOTES)
    notes.append(skewed_df)
    assert len(list_data_files(notes, 202401)) == 1
    assert len(list_data_files(notes, 202402)) >= 4


def test_append_does_not_commit_orphan_files_from_killed_write(spark, notes):
    before = content(notes)
    stale_task_dir = Path(
        notes.path, "_temporary/0/task_202407040000_0001_m_000000/month=202402"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        list_data_files(notes, 202402).pop(), stale_task_dir / "part-leftover.parquet"
    )
    notes.append(make_dataframe(spark, NOTES, BATCH[1:2]))
    assert content(notes) == [*before, "d new"]


@pytest.mark.parametrize(
    "partitioning", [NOTES.partitioning, SINGLE_PARTITION], ids=["months", "whole"]
)
def test_failed_overwrite_preserves_existing_rows(spark, warehouse, partitioning):
    notes = warehouse.table(replace(NOTES, partitioning=partitioning))
    notes.overwrite(make_dataframe(spark, NOTES, EXISTING_ROWS))
    before = content(notes)
    batch_df = make_dataframe(spark, NOTES, BATCH)
    failing_df = batch_df.repartition(2).withColumn(
        "note", F.raise_error("no good").cast("string")
    )
    with pytest.raises(PySparkException, match="no good"):
        notes.overwrite(failing_df)
    assert content(notes) == before
    notes.overwrite(batch_df)
    assert content(notes) == ["a new", "d new", "e new"]
    notes.overwrite(notes.read().filter("key > 'a'"))
    assert content(notes) == ["d new", "e new"]
    notes.overwrite(batch_df.limit(0))
    assert content(notes) == []


def test_merge_rewrites_only_partitions_with_replaced_rows(spark, notes):
    january_files = list_data_files(notes, 202401)
    february_files = list_data_files(notes, 202402)
    notes.merge(make_dataframe(spark, NOTES, BATCH))
    assert content(notes) == MERGED
    assert not january_files & list_data_files(notes, 202401)
    assert february_files < list_data_files(notes, 202402)
    assert not list(Path(notes.path, "_merges").iterdir())


def test_merge_can_move_and_delete_last_rows_of_partition(spark, notes):
    deletes_df = make_dataframe(spark, NOTES, [(None,), ("b",)])
    notes.merge(
        make_dataframe(spark, NOTES, [("c", "2024-05-01", "moved")]), deletes_df
    )
    assert content(notes) == ["a old", "c moved"]


def test_merge_interrupted_during_staging_leaves_table_unchanged(
    spark, warehouse, notes
):
    before = content(notes)
    with stopped_at(Table, "_partitions_in"):
        notes.merge(make_dataframe(spark, NOTES, BATCH))
    assert content(warehouse.table(NOTES)) == before


def test_partially_published_merge_is_recovered_exactly_once(spark, warehouse, notes):
    with stopped_at(Table, "_publish_merge", after=True):
        notes.merge(make_dataframe(spark, NOTES, BATCH))
    # Simulate a partial publish: January deleted but not replaced, February appended, March missing.
    for data_file in list_data_files(notes, 202401) | list_data_files(notes, 202403):
        data_file.unlink()
    assert content(warehouse.table(NOTES)) == MERGED

    notes.merge(make_dataframe(spark, NOTES, [("a", "2024-01-05", "newer")]))
    assert "a newer" in content(warehouse.table(NOTES))


def test_table_with_interrupted_rebuild_is_treated_as_missing(spark, notes):
    Path(f"{notes.path}.unfinished").touch()
    assert not notes.exists()
    notes.merge(make_dataframe(spark, NOTES, BATCH))
    assert notes.exists() and content(notes) == ["a new", "d new", "e new"]


def test_adopted_files_are_read_in_place_and_never_modified(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inputs"
    write_input_file(input_dir, RAW_STOCKS, [("OLD", "Old Co")])
    original_paths = sorted(input_dir.rglob("*"))
    warehouse.adopt(str(input_dir))
    store(warehouse, RAW_STOCKS, [("NEW", "New Co")])

    stocks = Warehouse(spark, warehouse.root).table(RAW_STOCKS)
    assert {row.symbol for row in stocks.read().collect()} == {"OLD", "NEW"}
    assert [row.symbol for row in stocks.read_appended().collect()] == ["NEW"]
    assert sorted(input_dir.rglob("*")) == original_paths
    with pytest.raises(ValueError, match="only be appended"):
        stocks.overwrite(stocks.read())
    with pytest.raises(ValueError, match="already has raw tables"):
        warehouse.adopt(str(tmp_path / "other"))


def test_open_raw_tables_supports_warehouse_and_input_directory(
    spark, warehouse, tmp_path
):
    write_input_file(tmp_path / "inputs", RAW_STOCKS, [("LANDED", "Landed Co")])
    store(warehouse, RAW_STOCKS, [("LOADED", "Loaded Co")])
    assert (
        open_raw_tables(spark, str(tmp_path / "inputs")).stocks.first().symbol
        == "LANDED"
    )
    assert open_raw_tables(spark, warehouse.root).stocks.first().symbol == "LOADED"


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_shared_folder(spark) in path for path in materialized_df.inputFiles()
    )


def test_scratch_block_cleans_up_only_its_own_intermediate_results(spark):
    def is_on_disk(df) -> bool:
        return all(files.exists(spark, path) for path in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with scratch_block(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        assert is_on_disk(scoped_df)
    assert is_on_disk(outer_df) and not is_on_disk(scoped_df)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
