"""Table specifications: columns, key, file format and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Partitioning:
    """Partitions rows into ``<name>=<integer>`` folders by a SQL ``expression`` over one column.

    If ``gathers`` is set, rows are repartitioned by partition value before writing. This prevents
    every task from writing a small file to each partition that a batch spans.
    """

    name: str
    column: str | None
    expression: str
    gathers: bool = True


def by_month(column: str) -> Partitioning:
    """Partition by month, e.g. ``month=202406``. Null dates go to ``month=0``."""
    date_expr = f"CAST({column} AS DATE)"
    return Partitioning(
        "month", column, f"coalesce(year({date_expr}) * 100 + month({date_expr}), 0)"
    )


def by_day(column: str, repartition: bool = True) -> Partitioning:
    """Partition by day, e.g. ``day=20240628``. Null dates go to ``day=0``."""
    day_expr = f"year({column}) * 10000 + month({column}) * 100 + day({column})"
    return Partitioning("day", column, f"coalesce({day_expr}, 0)", repartition)


# A single ``part=0`` partition for tables with no date to partition by. Spark can stage and swap
# in a replacement partition folder, but cannot do the same for files at the table root.
SINGLE_PARTITION = Partitioning("part", None, "0", gathers=False)


@dataclass(frozen=True, kw_only=True)
class TableSpec:
    """A table definition. ``columns`` maps column names to Spark types, in schema order.

    If ``versioned_by`` names a column, updates are appended. The files may then contain multiple
    rows per key, and the row with the highest version is the current one.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partitioning: Partitioning | None = None
    versioned_by: str | None = None
    file_format: str = "parquet"
    file_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @cached_property
    def schema(self) -> StructType:
        """The schema as a ``StructType``. Requires an active SparkSession."""
        return StructType.fromDDL(self.ddl)


@dataclass(frozen=True, kw_only=True)
class RawTableSpec(TableSpec):
    """An insert-only table with constraints enforced on every load.

    ``max_lengths`` is measured in code points. ``parents`` maps each foreign key to the table it
    references. ``time_column`` determines freshness, and its values default to the load time.
    """

    layer: str = "raw"
    max_lengths: Mapping[str, int]
    required: tuple[str, ...]
    parents: Mapping[str, "RawTableSpec"] = field(default_factory=dict)
    time_column: str = "created_at"
