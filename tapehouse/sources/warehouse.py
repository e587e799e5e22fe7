"""A warehouse of tables under one root directory, laid out as ``<root>/<layer>/<table>``."""

import json
from collections.abc import Iterable
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tapehouse.session import run_concurrently, temporary_settings
from tapehouse.sources import files
from tapehouse.sources.inputs import InputFolder, RawTables
from tapehouse.sources.schemas import RAW_TABLES
from tapehouse.sources.scratch import new_scratch_path
from tapehouse.sources.spec import SINGLE_PARTITION, RawTableSpec, TableSpec
from tapehouse.sources.table import Table

# A copy task can write up to this many monthly partitions without sorting its rows.
_COPY_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 16}


class Warehouse(RawTables):
    """Provides access to the tables under ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._adoption_note = f"{self.root}/adopted.json"
        self._adopted: dict[str, str] = {}
        if files.exists(spark, self._adoption_note):
            self._adopted = json.loads(files.read_text(spark, self._adoption_note))

    @classmethod
    def scratch(cls, spark: SparkSession, raw_dir: str | None = None) -> Self:
        """Create a temporary warehouse, optionally backed by the raw tables in ``raw_dir``."""
        warehouse = cls(spark, new_scratch_path(spark))
        if raw_dir:
            warehouse.adopt(raw_dir)
        return warehouse

    def adopt(
        self, raw_dir: str, table_names: Iterable[str] = tuple(RAW_TABLES)
    ) -> None:
        """Register the raw tables in an input directory without copying their files.

        Raw tables are insert-only, so the input directory is never modified. Reads return its rows
        together with any rows later appended under the warehouse root.
        """
        inputs = InputFolder(self.spark, raw_dir)
        paths = {name: inputs.location(RAW_TABLES[name]) for name in table_names}
        if paths == self._adopted:
            return
        if self.has_raw_tables():
            raise ValueError(f"{self.root} already has raw tables")
        files.create_text_file(self.spark, self._adoption_note, json.dumps(paths))
        self._adopted = paths

    def copy_from(self, raw_dir: str) -> None:
        """Initialize the raw tables by copying an input directory, so they support deletes."""
        inputs = InputFolder(self.spark, raw_dir)
        missing_specs = [spec for spec in RAW_TABLES.values() if not self.has(spec)]
        if self._adopted or not missing_specs:
            raise ValueError(f"{self.root} already has raw tables")
        copy_jobs = [
            partial(self.table(spec).append, inputs.read(spec), gather=False)
            for spec in missing_specs
        ]
        with temporary_settings(self.spark, _COPY_SETTINGS):
            run_concurrently(self.spark, copy_jobs)

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a table's current rows, or an empty DataFrame if it has not been written."""
        return self._locate(spec).read()

    def has(self, spec: TableSpec) -> bool:
        """Return whether a table has been fully written."""
        return self._locate(spec).exists()

    def has_raw_tables(self) -> bool:
        """Return whether any raw table has been adopted or loaded."""
        return bool(self._adopted) or files.exists(
            self.spark, f"{self.root}/{RawTableSpec.layer}"
        )

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, first recovering any interrupted merge."""
        table = self._locate(spec)
        table.recover()
        return table

    def store_report(self, name: str, df: DataFrame) -> Table:
        """Overwrite ``reports/<name>`` with ``df``."""
        columns = dict(df.dtypes)
        spec = TableSpec(
            layer="reports",
            name=name,
            columns=columns,
            key=(),
            partitioning=SINGLE_PARTITION,
        )
        table = self.table(spec)
        table.overwrite(df)
        return table

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must stay with its target tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _locate(self, spec: TableSpec) -> Table:
        path = f"{self.root}/{spec.layer}/{spec.name}"
        return Table(self.spark, spec, path, self._adopted.get(spec.name))


def open_raw_tables(spark: SparkSession, path: str) -> Warehouse | InputFolder:
    """Open the raw tables at ``path``, either a warehouse root or an input directory."""
    warehouse = Warehouse(spark, path)
    return warehouse if warehouse.has_raw_tables() else InputFolder(spark, path)
