"""Load text feeds into the raw stock, account, order and trade tables.

Loads are insert-only and keep the first valid line per key, so they can be rerun or restarted
without changing existing rows. Invalid lines are quarantined without affecting other lines.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.conditions import first_matching_name, concat_matching_names
from tapehouse.functions.parsing import parse_text
from tapehouse.functions.times import time_literal
from tapehouse.operators.keyed import (
    select_rows_to_insert,
    prefilter_stored_keys,
    union_all,
)
from tapehouse.operators.skew import skew_join
from tapehouse.session import run_concurrently
from tapehouse.sources.schemas import (
    FEED_BY_TABLE,
    RAW_ACCOUNTS,
    RAW_ORDERS,
    RAW_STOCKS,
    RAW_TRADES,
)
from tapehouse.sources.scratch import materialize
from tapehouse.sources.spec import RawTableSpec, TableSpec
from tapehouse.sources.warehouse import Warehouse

# Dependency order: each step's tables reference only tables from earlier steps.
_LOAD_STEPS = ((RAW_STOCKS, RAW_ACCOUNTS), (RAW_ORDERS,), (RAW_TRADES,))


def quarantine_of(target: RawTableSpec) -> TableSpec:
    """Return the spec of the table that keeps rejected lines verbatim for correction and reload."""
    feed_spec = FEED_BY_TABLE[target.name]
    rejection_columns = {
        "defect": "string",
        "defect_columns": "string",
        "line_hash": "bigint",
    }
    # Line numbers can repeat across deliveries, so the key includes a content hash.
    return TableSpec(
        layer="quarantine",
        name=feed_spec.name,
        columns={**feed_spec.columns, **rejection_columns},
        key=("line_no", "line_hash"),
    )


def conform(
    feed: DataFrame, target: RawTableSpec, loaded_at: datetime | None
) -> DataFrame:
    """Deduplicate feed lines and cast their values to the target schema.

    Unparseable, out-of-range or overlong values become null and are listed in ``bad_columns``.
    A missing timestamp defaults to ``loaded_at``. The ``sent`` struct preserves the raw text.
    """
    raw_columns = {name: F.col(f"sent.{name}") for name in target.columns}
    parsed_columns = {
        name: _parse_column(text, name, target, loaded_at)
        for name, text in raw_columns.items()
    }
    parse_failures = {
        name: F.isnotnull(text) & F.isnull(name) for name, text in raw_columns.items()
    }
    return (
        feed.distinct()
        .select("line_no", F.struct(*target.columns).alias("sent"))
        .withColumns(parsed_columns)
        .select(
            "line_no",
            *target.columns,
            concat_matching_names(parse_failures).alias("bad_columns"),
            "sent",
        )
    )


def _parse_column(
    text: Column, name: str, target: RawTableSpec, loaded_at: datetime | None
) -> Column:
    if name in target.max_lengths:
        return F.when(F.length(text) <= target.max_lengths[name], text)
    value = parse_text(F.trim(text), target.columns[name])
    if name == target.time_column and loaded_at:
        return F.when(text.isNull(), time_literal(loaded_at)).otherwise(value)
    return value


def enforce_constraints(
    lines: DataFrame,
    target: RawTableSpec,
    parents: Mapping[str, DataFrame],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``defect`` and ``defect_columns`` for each conformed line's first violation, if any.

    Defects are 'bad_value', 'missing_value' and 'orphan', in that order. ``parents`` maps each
    foreign key column to its parent table; null foreign keys pass the referential check.
    """
    joined, orphan_conditions = lines, {}
    for column, parent in parents.items():
        parent_keys = prefilter_stored_keys(
            parent, lines if sample is None else sample, [column]
        )
        parent_keys = parent_keys.withColumn(f"known_{column}", F.lit(True))
        joined = skew_join(
            joined, parent_keys, [column], "left", spread_by="line_no", sample=sample
        )
        orphan_conditions[column] = F.isnotnull(column) & F.isnull(f"known_{column}")

    columns_by_defect = {
        "bad_value": F.col("bad_columns"),
        "missing_value": concat_matching_names(
            {name: F.isnull(name) for name in target.required}
        ),
        "orphan": concat_matching_names(orphan_conditions),
    }
    has_defect = {defect: names != "" for defect, names in columns_by_defect.items()}
    defect_columns = F.coalesce(
        *(
            F.when(has_defect[defect], columns_by_defect[defect])
            for defect in has_defect
        )
    )
    return joined.select(
        *lines.columns,
        first_matching_name(has_defect).alias("defect"),
        defect_columns.alias("defect_columns"),
    )


def validate_feed(
    feed: DataFrame,
    target: RawTableSpec,
    loaded_at: datetime | None,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Conform, validate and materialize a feed for reuse. Only rejected lines retain ``sent``."""
    (key,) = target.key
    raw_values = F.col("sent")
    lines = enforce_constraints(
        conform(feed, target, loaded_at), target, parents, sample=feed
    )
    return materialize(
        lines.withColumns(
            {
                "record_key": raw_values[key],
                "sent": F.when(F.isnotnull("defect"), raw_values),
            }
        )
    )


def select_new_rows(
    lines: DataFrame, target: RawTableSpec, existing: DataFrame
) -> DataFrame:
    """Return the first valid line for each key not in ``existing``, in the target schema."""
    valid = lines.filter("defect IS NULL").select("line_no", *target.columns)
    return select_rows_to_insert(existing, valid, target.key, ["line_no"]).drop(
        "line_no"
    )


def quarantine(warehouse: Warehouse, target: RawTableSpec, lines: DataFrame) -> None:
    """Insert the ``lines`` that failed validation into quarantine, skipping duplicates."""
    line_hash = F.xxhash64(F.to_json("sent")).alias("line_hash")
    rejected = lines.filter("defect IS NOT NULL").select(
        "line_no", "sent.*", "defect", "defect_columns", line_hash
    )
    warehouse.table(quarantine_of(target)).insert_new(rejected)


def store(
    warehouse: Warehouse, target: RawTableSpec, lines: DataFrame, new_rows: DataFrame
) -> None:
    """Append ``new_rows`` to the target table and quarantine the rejected ``lines``."""
    writes = (
        partial(warehouse.table(target).append, new_rows),
        partial(quarantine, warehouse, target, lines),
    )
    run_concurrently(warehouse.spark, writes)


def classify_line_outcomes(
    lines: DataFrame, target: RawTableSpec, existing: DataFrame
) -> DataFrame:
    """Return each validated line's outcome as if loaded sequentially into ``existing``.

    A line whose key already exists is a 'duplicate' even if it is also an orphan.
    """
    (key,) = target.key
    defect = F.col("defect")
    line_no = F.col("line_no")
    existing_keys = prefilter_stored_keys(existing, lines, [key]).withColumn(
        "is_stored", F.lit(True)
    )
    key_status = (
        lines.groupBy(key)
        .agg(F.min(F.when(defect.isNull(), line_no)).alias("first_valid_line"))
        .join(existing_keys, key, "left")
    )
    outcome = (
        F.when(defect != "orphan", defect)
        .when(F.col("is_stored") | (line_no > F.col("first_valid_line")), "duplicate")
        .when(defect == "orphan", defect)
        .otherwise("inserted")
    )
    return skew_join(lines, key_status, [key], "left", spread_by="line_no").select(
        F.lit(target.name).alias("table_name"),
        "line_no",
        "record_key",
        outcome.alias("outcome"),
    )


def load_feed(
    warehouse: Warehouse, target: RawTableSpec, feed: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Validate a feed against the current parent tables, load it and return the validated lines."""
    parents = {
        column: warehouse.read(parent) for column, parent in target.parents.items()
    }
    lines = validate_feed(feed, target, loaded_at, parents)
    store(
        warehouse, target, lines, select_new_rows(lines, target, warehouse.read(target))
    )
    return lines


def load_reference_data(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], loaded_at: datetime
) -> DataFrame:
    """Load the four feeds (keyed by raw table name) in dependency order; return line outcomes."""

    def load_table(target: RawTableSpec) -> DataFrame:
        # A DataFrame's file listing is fixed at read time, so this remains a pre-load snapshot.
        snapshot = warehouse.read(target)
        lines = load_feed(warehouse, target, feeds[target.name], loaded_at)
        return classify_line_outcomes(lines, target, snapshot)

    outcomes = []
    for step in _LOAD_STEPS:
        outcomes += run_concurrently(
            warehouse.spark, [partial(load_table, target) for target in step]
        )
    return union_all(outcomes)
