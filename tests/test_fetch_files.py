"""Tests for ingesting archives with one file per fetch. The corrupt files are synthetic."""

import io
from datetime import date

import pyarrow.parquet as pq
import pytest

from tapehouse.ingest import fetch_files
from tapehouse.sources.schemas import ARCHIVED_BARS, RAW_STOCKS
from tapehouse.sources.table import Table
from tests.builders import make_arrow_table, store


def to_parquet_bytes(**prices) -> bytes:
    rows = [
        ("IGNORED", None, f"2024-03-{day[1:]}", *[price] * 4, 100)
        for day, price in prices.items()
    ]
    buffer = io.BytesIO()
    pq.write_table(
        make_arrow_table(ARCHIVED_BARS, rows).drop_columns("fetch_date"), buffer
    )
    return buffer.getvalue()


def test_compacting_empty_directory_returns_no_rows(warehouse, tmp_path):
    assert fetch_files.compact_fetch_files(warehouse, str(tmp_path)).isEmpty()


def test_limits_batch_size_sent_to_python_workers(spark, tmp_path, monkeypatch):
    for day in range(1, 13):
        path = tmp_path / f"raw/parquet/symbol=AAA/date=2024-03-{day:02}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(1024**2))
    original_decode = fetch_files._decode_parquet

    def decode_with_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 4 * 1024**2:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_decode([batch])

    monkeypatch.setattr(fetch_files, "_decode_parquet", decode_with_size_limit)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    files_df = fetch_files.read_fetch_files(session, str(tmp_path))
    assert [row.bars for row in files_df.collect()] == [None] * 12
