"""A file-based table stored in one directory, with writes that are recoverable on rerun.

Any Spark reader can load the directory, and data is modified only through Spark's built-in writers.
A table supports one writer at a time, and readers are not isolated from in-progress writes.
"""

import json
import logging
import secrets
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators.keyed import (
    select_rows_to_insert,
    join_null_safe,
    last_per_key,
    merge_by_key,
)
from tapehouse.operators.prefilter import filter_candidates, split_candidates
from tapehouse.sources import files
from tapehouse.sources.scratch import DENSE_CODEC, materialize, create_summary_df
from tapehouse.sources.spec import TableSpec

log = logging.getLogger(__name__)

# Hadoop commits every completed task under a write's attempt ID, which defaults to 0. Without a
# unique ID, the next append would commit orphaned task output from a killed application.
_ATTEMPT_NUMBER_OPTION = "mapreduce.job.application.attempt.id"

_PARQUET_OPTIONS = {
    "compression": DENSE_CODEC,
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class _MergePlan:
    """The partitions that a staged merge overwrites, truncates, and appends to."""

    rewritten: list[int]
    emptied: list[int]
    extended: list[int]


class Table:
    """A table stored at ``path``, unioned with optional read-only data at ``adopted_path``."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        adopted_path: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = path
        self._adopted_path = adopted_path
        # Spark readers ignore directories whose names start with an underscore.
        self._merges_path = f"{path}/_merges"

    def exists(self) -> bool:
        """Return whether the table exists, treating an interrupted rebuild as missing."""
        path_exists = files.exists(self.spark, self.path)
        return path_exists and not files.is_unfinished(self.spark, self.path)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table is missing.

        If ``near`` is given, prune the scan to the partitions that its rows map to.
        """
        if not self.exists() and not self._adopted_path:
            return self._no_rows()
        partitions = None
        if near is not None and self.spec.partitioning:
            partitions = self._partitions_of(self._with_partition(near))
        dfs = [self._scan(self.path, partitions)] if self.exists() else []
        if self._adopted_path:
            adopted_df = self.spark.read.schema(self.spec.ddl).parquet(
                self._adopted_path
            )
            dfs.append(self._with_partition(adopted_df))
        df = dfs[0] if len(dfs) == 1 else dfs[0].unionByName(dfs[1])
        if partitions is not None:
            df = self._within(df, partitions)
        if self.spec.versioned_by:
            df = last_per_key(df, self.spec.key, [self.spec.versioned_by])
        return df.select(*self.spec.columns)

    def read_since(self, start_df: DataFrame) -> DataFrame:
        """Read a date-partitioned table from the earliest partition in ``start_df`` onward."""
        start_partitions = self._partitions_of(self._with_partition(start_df))
        if not start_partitions or not self.exists():
            return self._no_rows()
        partitions = {
            p for p in self._partitions_in(self.path) if p >= min(start_partitions)
        }
        return self._scan(self.path, partitions).select(*self.spec.columns)

    def read_appended(self) -> DataFrame:
        """Return the current rows, excluding those under ``adopted_path``."""
        return Table(self.spark, self.spec, self.path).read()

    def latest_date(self) -> date | None:
        """Return a date-partitioned table's maximum date from its latest non-empty partition."""
        if not self.exists():
            return None
        for partition in sorted(self._partitions_in(self.path), reverse=True):
            df = self._scan(self.path, [partition])
            max_date = df.agg(F.max(self.spec.partitioning.column)).first()[0]
            if max_date is not None:
                return max_date
        return None

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        The new data is written once, alongside the existing data, which stays readable until each
        partition is replaced at commit time.
        """
        self._require_changeable()
        partitions = self._partitions_in(self.path) if self.exists() else set()
        if not partitions:
            self._create(materialize(df) if self.exists() else df)
            return
        files_before = {
            partition: self._files_of(partition) for partition in partitions
        }
        self._swap_in(self._writer(df))
        self._empty(p for p in partitions if self._files_of(p) == files_before[p])

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append ``df`` without modifying existing files.

        With ``gather=False`` the shuffle is skipped and each task writes its own file per partition.
        """
        if self.exists():
            self._writer(df, gather).mode("append").save(self.path)
        else:
            self._create(df, gather)

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose key is not in the table. Rows sharing a key must be exact duplicates."""
        self.append(select_rows_to_insert(self.read(near=df), df, self.spec.key))

    def merge(self, source_df: DataFrame, retired: DataFrame | None = None) -> None:
        """Upsert ``source_df`` into the table by key.

        Source keys must be unique and are matched null-safely. Existing rows with a key in
        ``retired`` are deleted. Only partitions with updates or deletes are rewritten; the rest are
        appended to. The result is fully staged before the table changes, so ``recover`` can resume.
        """
        self._require_changeable()
        if not self.exists():
            self._create(source_df)
            return
        with files.work_folder(self.spark, self._merges_path) as staging_dir:
            plan = self._stage_merge(source_df, retired, staging_dir)
            files.create_text_file(
                self.spark, f"{staging_dir}/plan.json", json.dumps(asdict(plan))
            )
            self._publish_merge(plan, staging_dir, resumed=False)
            files.create_text_file(self.spark, f"{staging_dir}/published")

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows whose key is in ``keys_df``, using a merge."""
        if self.exists() and not keys_df.isEmpty():
            self.merge(self._no_rows(), retired=keys_df)

    def recover(self) -> None:
        """Complete any merge interrupted after staging. Call before computing the next write."""
        for staging_dir in files.children(self.spark, self._merges_path):
            is_staged = files.exists(self.spark, f"{staging_dir}/plan.json")
            if is_staged and not files.exists(self.spark, f"{staging_dir}/published"):
                log.warning("Finishing an interrupted merge into %s", self.spec.name)
                plan = _MergePlan(
                    **json.loads(
                        files.read_text(self.spark, f"{staging_dir}/plan.json")
                    )
                )
                self._publish_merge(plan, staging_dir, resumed=True)
                files.create_text_file(self.spark, f"{staging_dir}/published")

    def _stage_merge(
        self, source_df: DataFrame, retired: DataFrame | None, staging_dir: str
    ) -> _MergePlan:
        """Stage the incoming batch and the new contents of partitions with updates or deletes."""
        key_cols = self.spec.key
        self._writer(source_df).save(f"{staging_dir}/incoming")
        incoming_df = self._scan(f"{staging_dir}/incoming")
        incoming_partitions = self._partitions_in(f"{staging_dir}/incoming")

        keys_df = incoming_df.select(*key_cols)
        if retired is not None:
            keys_df = materialize(
                keys_df.union(retired.select(*key_cols)).to(keys_df.schema)
            )
        pruned_df = self._stored_near_keys(keys_df)
        if not incoming_partitions:
            pruned_df = filter_candidates(pruned_df, keys_df)
        matched_partitions = self._partitions_of(
            join_null_safe(pruned_df, keys_df, key_cols, "left_semi")
        )
        if matched_partitions and not incoming_partitions:
            # Rows that cannot match are read partition by partition and written without a shuffle.
            candidates_df, unaffected_df = split_candidates(
                self._scan(self.path, matched_partitions), keys_df
            )
            retained_df = self._gathered(
                join_null_safe(candidates_df, keys_df, key_cols, "left_anti")
            )
            self._writer(unaffected_df.unionByName(retained_df), gather=False).save(
                f"{staging_dir}/rewritten"
            )
        elif matched_partitions:
            existing_df = self._scan(self.path, matched_partitions)
            if retired is not None:
                merged_df = join_null_safe(
                    existing_df, keys_df, key_cols, "left_anti"
                ).unionByName(incoming_df)
            else:
                merged_df = merge_by_key(existing_df, incoming_df, key_cols)
            self._writer(self._within(merged_df, matched_partitions)).save(
                f"{staging_dir}/rewritten"
            )
        rewritten = self._partitions_in(f"{staging_dir}/rewritten")
        return _MergePlan(
            sorted(rewritten),
            sorted(matched_partitions - rewritten),
            sorted(incoming_partitions - matched_partitions),
        )

    def _publish_merge(self, plan: _MergePlan, staging_dir: str, resumed: bool) -> None:
        if plan.rewritten:
            self._swap_in(
                self._writer(self._scan(f"{staging_dir}/rewritten"), gather=False)
            )
        self._empty(plan.emptied)
        if plan.extended:
            inserts_df = self._within(
                self._scan(f"{staging_dir}/incoming"), plan.extended
            )
            if resumed:
                existing_df = self._scan(self.path, plan.extended)
                inserts_df = join_null_safe(
                    inserts_df, existing_df, self.spec.key, "left_anti"
                )
            self._writer(inserts_df, gather=resumed).mode("append").save(self.path)

    def _swap_in(self, writer: DataFrameWriter) -> None:
        """Overwrite only the partitions that ``writer`` has rows for."""
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )

    def _empty(self, partitions: Iterable[int]) -> None:
        for partition in partitions:
            writer = (
                self._no_rows().write.format(self.spec.file_format).mode("overwrite")
            )
            writer.save(self._partition_path(partition))

    def _files_of(self, partition: int) -> set[str]:
        return set(files.children(self.spark, self._partition_path(partition)))

    def _partition_path(self, partition: int) -> str:
        return f"{self.path}/{self.spec.partitioning.name}={partition:d}"

    def _stored_near_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read rows that may match ``keys_df``, using partition pruning or a key range filter."""
        if self.spec.partitioning.column in self.spec.key:
            return self._scan(
                self.path, self._partitions_of(self._with_partition(keys_df))
            )
        # IDs increase with each load, so min/max file statistics skip most of the table.
        leading_key = F.col(self.spec.key[0])
        min_key, max_key = keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
        return self._scan(self.path).filter(
            leading_key.between(min_key, max_key) | leading_key.isNull()
        )

    def _create(self, df: DataFrame, gather: bool = True) -> None:
        writer = self._writer(df, gather).mode("overwrite")
        with files.unfinished_marker(self.spark, self.path):
            writer.option("partitionOverwriteMode", "static").save(self.path)

    def _gathered(self, df: DataFrame) -> DataFrame:
        # Unlike repartitioning, rebalancing splits a large partition across multiple tasks.
        return df.hint("rebalance", self.spec.partitioning.name)

    def _writer(self, df: DataFrame, gather: bool = True) -> DataFrameWriter:
        partitioning = self.spec.partitioning
        df = self._with_partition(df.to(self.spec.schema))
        if partitioning and partitioning.gathers and gather:
            df = self._gathered(df)
        codec_options = _PARQUET_OPTIONS if self.spec.file_format == "parquet" else {}
        options = {**codec_options, **self.spec.file_options}
        writer = df.write.format(self.spec.file_format).options(**options)
        writer = writer.option(_ATTEMPT_NUMBER_OPTION, secrets.randbits(31))
        return writer.partitionBy(partitioning.name) if partitioning else writer

    def _scan(self, path: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the rows under ``path``. If ``partitions`` is given, list only those directories."""
        spec, directories = self.spec, [path]
        if partitions is not None:
            directories = [
                f"{path}/{spec.partitioning.name}={p}" for p in sorted(partitions)
            ]
            directories = [d for d in directories if files.exists(self.spark, d)]
            if not directories:
                return self._with_partition(self._no_rows())
        schema = (
            f"{spec.ddl}, {spec.partitioning.name} int"
            if spec.partitioning
            else spec.ddl
        )
        options = {**spec.file_options, "basePath": path}
        return self.spark.read.load(directories, spec.file_format, schema, **options)

    def _no_rows(self) -> DataFrame:
        return create_summary_df(self.spark, [], self.spec.columns)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        partitioning = self.spec.partitioning
        if not partitioning:
            return df
        return df.withColumn(partitioning.name, F.expr(partitioning.expression))

    def _partitions_of(self, df: DataFrame) -> set[int]:
        return {
            row[0]
            for row in df.select(self.spec.partitioning.name).distinct().collect()
        }

    def _partitions_in(self, path: str) -> set[int]:
        prefix = f"{path}/{self.spec.partitioning.name}="
        children = files.children(self.spark, path)
        return {
            int(child.removeprefix(prefix))
            for child in children
            if child.startswith(prefix)
        }

    def _within(self, df: DataFrame, partitions: Collection[int]) -> DataFrame:
        return df.filter(F.col(self.spec.partitioning.name).isin(sorted(partitions)))

    def _require_changeable(self) -> None:
        if self._adopted_path:
            raise ValueError(
                f"{self.spec.name} has adopted rows, so it can only be appended to"
            )
        if not self.spec.partitioning:
            raise ValueError(
                f"{self.spec.name} has no partitions, so it can only be appended to"
            )
