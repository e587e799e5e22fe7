"""Replay or compact an archive directory containing one small file per fetch and format::

    raw/json/symbol=<symbol>/date=<fetch date>.json          vendor response body
    raw/parquet/symbol=<symbol>/date=<fetch date>.parquet    parsed bars, unrounded

Symbol and date come from the path; files with other paths are ignored. Each file is read in full
and validated independently, so a corrupt file affects no others. The directory is never modified.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.conditions import all_of, first_matching_name
from tapehouse.functions.kernels import register_pickle_by_value
from tapehouse.functions.money import fits_price
from tapehouse.functions.parsing import parse_text
from tapehouse.ingest.archive import BAR_ARCHIVE, import_fetches
from tapehouse.ingest.payloads import parse_payloads
from tapehouse.ingest.prices import load_prices
from tapehouse.operators.keyed import first_per_key
from tapehouse.session import temporary_settings
from tapehouse.sources import files
from tapehouse.sources.schemas import (
    ARCHIVED_BARS,
    BAR_KEY,
    BAR_PRICES,
    BAR_VALUES,
    FETCH_KEY,
)
from tapehouse.sources.scratch import materialize, create_summary_df
from tapehouse.sources.spec import TableSpec
from tapehouse.sources.warehouse import Warehouse

register_pickle_by_value(__name__)

FILE_KEY = (*FETCH_KEY, "file_format")

REJECTED_FILES = TableSpec(
    layer="quarantine",
    name="fetch_files",
    columns={
        "symbol": "string",
        "fetch_date": "date",
        "file_format": "string",
        "defect": "string",
    },
    key=FILE_KEY,
)

# Each row holds an entire file, so limit batches by bytes to bound Python worker memory.
FILE_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * 1024**2}

_BAR_COLUMNS = ("price_date", *BAR_VALUES)
_BAR = pa.struct(
    {
        "price_date": pa.date32(),
        **dict.fromkeys(BAR_PRICES, pa.float64()),
        "volume": pa.int64(),
    }
)


def read_fetch_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``(symbol, fetch_date, file_format, bars)`` per file; ``bars`` is null if corrupt."""
    bar_type = ", ".join(
        f"{name}: {ARCHIVED_BARS.columns[name]}" for name in _BAR_COLUMNS
    )
    schema = f"symbol string, fetch_date date, file_format string, bars array<struct<{bar_type}>>"
    with temporary_settings(spark, FILE_BATCH_SETTINGS | _small_file_settings(spark)):
        parquet_keys, parquet_files = _read_files_by_format(
            spark, archive_dir, "parquet"
        )
        json_keys, json_files = _read_files_by_format(spark, archive_dir, "json")
        parsed_parquet = parquet_files.mapInArrow(_decode_parquet, schema)
        body = F.try_validate_utf8(F.col("content").cast("string"))
        parsed_json = parse_payloads(json_files.withColumn("body", body))
        parsed_files = materialize(
            parsed_json.select(*parsed_parquet.columns).union(parsed_parquet)
        )
    # Spark lists zero-byte files but skips them during the scan.
    empty_files = materialize(
        json_keys.union(parquet_keys).join(parsed_files, list(FILE_KEY), "left_anti")
    )
    return parsed_files.unionByName(empty_files, allowMissingColumns=True)


def replay_fetch_files(warehouse: Warehouse, archive_dir: str) -> DataFrame:
    """Insert bars missing from the price table and return the stored rows with their file keys.

    Each file is either accepted in full or recorded in ``REJECTED_FILES``. Deduplication keeps the
    earliest fetch of each bar, breaking ties in favour of the JSON file, which is the original.
    """
    prices_in_range = F.forall(
        "bars", lambda bar: all_of(fits_price(bar[name]) for name in BAR_PRICES)
    )
    defects = {
        "damaged": F.isnull("bars"),
        "price_out_of_range": ~prices_in_range,
        "unknown_symbol": F.isnull("known"),
    }
    validated = (
        read_fetch_files(warehouse.spark, archive_dir)
        .join(
            warehouse.stocks.select("symbol", F.lit(True).alias("known")),
            "symbol",
            "left",
        )
        .withColumn("defect", first_matching_name(defects))
    )
    rejected = validated.filter("defect IS NOT NULL").select(*REJECTED_FILES.columns)
    warehouse.table(REJECTED_FILES).insert_new(rejected)

    source_columns = ["fetch_date", "file_format"]
    bars = validated.filter("defect IS NULL").select(*FILE_KEY, F.inline("bars"))
    deduplicated = materialize(first_per_key(bars, BAR_KEY, source_columns))
    is_inserted = load_prices(
        warehouse,
        deduplicated,
        source_columns,
        F.col("fetch_date").cast("timestamp_ntz"),
    )
    inserted = warehouse.prices.filter(is_inserted).join(
        deduplicated.select(*BAR_KEY, *source_columns), list(BAR_KEY)
    )
    return inserted.select("id", *BAR_KEY, *BAR_VALUES, *source_columns)


def compact_fetch_files(warehouse: Warehouse, archive_dir: str) -> DataFrame:
    """Import each fetch into the bar archive, using JSON if intact and falling back to Parquet.

    Returns one row per fetch with the state of both files, the number of dates on which they
    differ, and control totals for the archived bars.
    """
    fetch_files = read_fetch_files(warehouse.spark, archive_dir)

    def select_format(file_format: str) -> DataFrame:
        state = F.when(F.isnull("bars"), "damaged").otherwise("intact")
        return fetch_files.filter(F.col("file_format") == file_format).select(
            *FETCH_KEY,
            state.alias(f"{file_format}_state"),
            F.col("bars").alias(file_format),
        )

    fetches = select_format("json").join(
        select_format("parquet"), list(FETCH_KEY), "full"
    )
    import_fetches(
        warehouse, fetches.select(*FETCH_KEY, F.inline(F.coalesce("json", "parquet")))
    )

    mismatched_bars = F.concat(
        F.array_except("json", "parquet"), F.array_except("parquet", "json")
    )
    mismatch_count = F.array_size(F.array_distinct(mismatched_bars["price_date"])).cast(
        "bigint"
    )
    control_totals = (
        warehouse.read(BAR_ARCHIVE)
        .groupBy(*FETCH_KEY)
        .agg(
            F.count("*").alias("bars_kept"),
            F.max("price_date").alias("last_price_date"),
            F.max("high_price").alias("highest_price"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return (
        fetches.select(
            *FETCH_KEY,
            "json_state",
            "parquet_state",
            mismatch_count.alias("differing_bars"),
        )
        .join(control_totals, list(FETCH_KEY), "left")
        .fillna({"json_state": "missing", "parquet_state": "missing", "bars_kept": 0})
    )


def _small_file_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings to avoid Spark's default of a task per listed directory and per 32 files."""
    listing_tasks = 4 * spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
        "spark.sql.sources.ignoreDataLocality": True,
        "spark.sql.files.openCostInBytes": 128 * 1024,
    }


def _read_files_by_format(
    spark: SparkSession, archive_dir: str, file_format: str
) -> tuple[DataFrame, DataFrame]:
    """Return all file keys for a format, and the key and ``content`` of each non-empty file."""
    format_dir = f"{archive_dir}/raw/{file_format}"
    if files.exists(spark, format_dir):
        scan = spark.read.load(format_dir, "binaryFile", recursiveFileLookup=True)
        contents = scan.select(F.col("_metadata.file_path").alias("path"), "content")
        listing = files.input_files_df(scan)
    else:
        contents = create_summary_df(spark, [], {"path": "string", "content": "binary"})
        listing = contents.select("path")
    base_path = files.absolute_path(spark, archive_dir)
    return _extract_file_key(listing, base_path, file_format), _extract_file_key(
        contents, base_path, file_format
    )


def _extract_file_key(df: DataFrame, base_path: str, file_format: str) -> DataFrame:
    """Replace ``path`` with the parsed file key, dropping paths that do not match the layout."""
    pattern = rf"(?s)/raw/{file_format}/symbol=(.*)/date=([^/]*)\.{file_format}\z"
    relative_path = F.substring(
        _decode_uri_path(F.col("path")), len(base_path) + 1, 2**31 - 1
    )
    symbol, date_text = (
        F.regexp_extract(relative_path, rf"\A{pattern}", group) for group in (1, 2)
    )
    return df.select(
        symbol.alias("symbol"),
        parse_text(date_text, "date").alias("fetch_date"),
        F.lit(file_format).alias("file_format"),
        *df.drop("path").columns,
    ).filter("fetch_date IS NOT NULL")


def _decode_uri_path(uri: Column) -> Column:
    """Return the percent-decoded path of a URI, without its scheme or authority."""
    path = F.regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    # Escape "+" so that url_decode does not convert it to a space.
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _decode_parquet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    null_bars = pa.nulls(1, pa.list_(_BAR))
    for batch in batches:
        decoded = (
            _parse_valid_bars(content.as_buffer()) for content in batch["content"]
        )
        bars = pa.concat_arrays(
            [null_bars if file_bars is None else file_bars for file_bars in decoded]
        )
        yield batch.select(list(FILE_KEY)).append_column("bars", bars)


def _parse_valid_bars(content: pa.Buffer) -> pa.ListArray | None:
    """Parse a Parquet file into a single list of bars, or return None if it is invalid.

    A valid file is readable and non-empty, with unique dates, no nulls and finite prices.
    """
    expected_schema = pa.schema([("symbol", pa.string()), *_BAR])
    try:
        table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
        table = table.select(expected_schema.names).cast(expected_schema)
    except (pa.ArrowException, OSError, KeyError):
        return None
    is_valid = (
        0 < len(table) == len(table["price_date"].unique())
        and not any(column.null_count for column in table.columns)
        and all(np.isfinite(table[price].to_numpy()).all() for price in BAR_PRICES)
    )
    if not is_valid:
        return None
    bars = table.drop_columns("symbol").to_struct_array().combine_chunks()
    return pa.ListArray.from_arrays([0, len(bars)], bars)
