"""Helpers for building small typed test tables. Values may be given as strings."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tapehouse.sources.spec import TableSpec
from tapehouse.sources.warehouse import Warehouse

LOADED_AT = datetime(2024, 7, 4)

Rows = Iterable[Sequence | Mapping]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(15,2)": pa.decimal128(15, 2),
}


def make_arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    """Build an Arrow table from positional or mapping rows. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(spec.columns, row))
        for row in rows
    ]
    columns = {}
    for name, data_type in spec.columns.items():
        values = [None if row.get(name) is None else str(row[name]) for row in records]
        columns[name] = pa.array(values, pa.string()).cast(_ARROW_TYPES[data_type])
    return pa.table(columns)


def make_dataframe(spark: SparkSession, spec: TableSpec, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def store(warehouse: Warehouse, spec: TableSpec, rows: Rows) -> None:
    warehouse.table(spec).append(
        make_dataframe(warehouse.spark, spec, rows).coalesce(1)
    )


def write_input_file(data_dir: Path, spec: TableSpec, rows: Rows | pa.Table) -> None:
    """Append a Parquet part file to an input table under ``data_dir``."""
    table_dir = Path(data_dir, f"{spec.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(spec, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
