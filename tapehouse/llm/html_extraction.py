"""Extract the main text of web pages by comparing pages from the same host.

1. Reduce pages to outlines, and group duplicates and near-duplicates into clusters (``family``).
2. Count the clusters that contain each text, per host.
3. Aggregate pages with the same tree and the same frequent texts into one layout.
4. Align the layouts to determine which blocks to keep.

Pages are parsed a second time to get the text of those blocks, which avoids storing any text.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.dom import parse_page
from tapehouse.llm.outlines import (
    Cell,
    CountedCell,
    compute_near_duplicate_key,
    build_outline,
)
from tapehouse.llm.tasks import prepare_session, text_or_empty
from tapehouse.llm.wrappers import (
    MIN_PAGES,
    MIN_PAGES_IN_ARTICLE,
    MIN_SITE_RATIO,
    MIN_SLOT_RATIO,
    Layout,
    TextStats,
    compute_boilerplate_masks,
)
from tapehouse.operators.keyed import first_per_key
from tapehouse.operators.sizes import repartition_if_small
from tapehouse.operators.skew import skew_join
from tapehouse.sources.scratch import materialize, materialize_with_cleanup

# A host whose distinct layouts exceed this size is split into several cohorts for alignment.
LAYOUT_BYTES_PER_COHORT = 2 * 1024**2

# Minimum size counted per layout, which bounds the number of small layouts in a cohort.
_MIN_LAYOUT_BYTES = 8 * 1024
# A cohort fits at least this many layouts of any size, so one huge layout cannot fragment a host.
_MIN_LAYOUTS = 32
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"

_PAGE_KEY = ["host", "page"]
_CELL_TYPES = {int: ("bigint", pa.int64()), bool: ("boolean", pa.bool_())}
_CELL_FIELDS = {
    name: _CELL_TYPES[py_type] for name, py_type in Cell.__annotations__.items()
}


def extract_main_text(
    pages: DataFrame, cohort_bytes: int = LAYOUT_BYTES_PER_COHORT
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row.

    Article blocks are joined with a single space, with character references decoded. The output
    excludes the host's template text, text outside its content slots, link lists, and elements
    marked as menus, ads, comments or similar. Every page contributes to template detection.

    Null or empty HTML yields an empty string. Pages without a URL are treated as one host, and a
    host with a single page relies on that page's structure alone. Duplicate pages count once when
    detecting template text.
    """
    prepare_session(pages.sparkSession)
    url = F.col("url").cast("string")
    input_df = pages.select(
        F.col("page_id").cast("bigint"),
        url,
        text_or_empty("html"),
        F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), _HOST_PATTERN, 1).alias(
            "host"
        ),
    )
    input_df = repartition_if_small(input_df)
    cell_schema = ", ".join(
        f"{name}: {sql_type}" for name, (sql_type, _) in _CELL_FIELDS.items()
    )
    schema = (
        f"host string, page binary, tree string, cells array<struct<{cell_schema}>>"
    )
    outlines = materialize_with_cleanup(
        input_df.sparkSession, lambda: input_df.mapInArrow(_extract_outlines, schema)
    )
    content_flags = materialize_with_cleanup(
        input_df.sparkSession, lambda: _flag_content_blocks(outlines, cohort_bytes)
    )

    schema = "page_id bigint, url string, host string, page binary, texts array<string>"
    blocks = input_df.mapInArrow(_extract_block_texts, schema)
    text = F.concat_ws(" ", F.filter("texts", lambda _, i: F.col("kept")[i]))
    # The flags grow with the corpus, and a shuffle hash join avoids sorting the texts.
    content_flags = content_flags.hint("shuffle_hash")
    joined = skew_join(
        blocks, content_flags, _PAGE_KEY, "left", spread_by="page_id", sample=outlines
    )
    return joined.select("page_id", "url", text.alias("text"))


def _flag_content_blocks(outlines: DataFrame, cohort_bytes: int) -> DataFrame:
    """Return a ``kept`` flag per block for each distinct page that contains text."""
    distinct_pages = materialize(outlines.dropDuplicates(_PAGE_KEY))
    pages = materialize(
        distinct_pages.join(_group_near_duplicate_pages(distinct_pages), _PAGE_KEY)
    )
    pages = materialize(_with_layout(pages, _find_frequent_texts(pages)))
    boilerplate_masks = materialize(
        _align_layouts(materialize(_aggregate_layouts(pages)), cohort_bytes)
    )
    flags = F.transform(
        "cells", lambda cell: ~F.array_contains(F.col("cuts")[cell.node], cell.key)
    )
    joined = skew_join(pages, boilerplate_masks, ["layout"], "inner", spread_by="page")
    return joined.select(*_PAGE_KEY, flags.alias("kept"))


def _count_shared_texts(pages: DataFrame, id_col: str) -> DataFrame:
    """Count distinct ``id_col`` values per shared text (``holders``) and per path (``fillers``)."""
    cells = pages.select("host", id_col, F.inline("cells"))
    id_count = F.count_distinct(id_col)
    text_counts = cells.groupBy("host", "path", "key", "in_article").agg(
        id_count.alias("holders")
    )
    text_counts = materialize(text_counts.filter("holders > 1"))
    path_counts = materialize(
        cells.groupBy("host", "path").agg(id_count.alias("fillers"))
    )
    return skew_join(
        text_counts, path_counts, ["host", "path"], "inner", spread_by="key"
    )


def _group_near_duplicate_pages(pages: DataFrame) -> DataFrame:
    shared_texts = materialize(
        _count_shared_texts(pages, "page").select("host", "key", "holders", "fillers")
    )
    cells = pages.select(*_PAGE_KEY, F.inline("cells"))
    return (
        skew_join(cells, shared_texts, ["host", "key"], "left", spread_by="page")
        .fillna({"holders": 1, "fillers": 1})
        .groupBy(*_PAGE_KEY)
        .agg(
            F.collect_list(F.struct(*Cell._fields, "holders", "fillers")).alias("cells")
        )
        .mapInArrow(
            _assign_near_duplicate_keys, "host string, page binary, family bigint"
        )
    )


def _find_frequent_texts(pages: DataFrame) -> DataFrame:
    """Find texts frequent across a host's clusters, flagging those that dominate their DOM path."""
    cluster_counts = materialize(
        pages.groupBy("host").agg(F.count_distinct("family").alias("families"))
    )
    text_counts = skew_join(
        _count_shared_texts(pages, "family"),
        cluster_counts,
        ["host"],
        "inner",
        spread_by="key",
    )
    min_pages = F.when(F.col("in_article"), MIN_PAGES_IN_ARTICLE).otherwise(MIN_PAGES)
    is_frequent = F.col("holders") >= F.greatest(
        min_pages, MIN_SITE_RATIO * F.col("families")
    )
    is_constant = (F.col("holders") >= MIN_SLOT_RATIO * F.col("fillers")).alias(
        "is_constant"
    )
    return materialize(
        text_counts.filter(is_frequent).select("host", "key", is_constant)
    )


def _with_layout(pages: DataFrame, frequent_texts: DataFrame) -> DataFrame:
    cells = pages.select(*_PAGE_KEY, F.inline("cells"))
    flagged = skew_join(
        cells, frequent_texts, ["host", "key"], "left", spread_by="page"
    )
    flagged = flagged.withColumn(
        "key", F.when(F.col("is_constant").isNotNull(), F.col("key"))
    )
    layout_json = F.to_json(F.struct("host", "tree", "tallies.node", "tallies.key"))
    layout_hash = F.unhex(F.substring(F.sha2(layout_json, 256), 1, 32))
    return pages.join(_aggregate_cell_counts(flagged, _PAGE_KEY), _PAGE_KEY).withColumn(
        "layout", layout_hash
    )


def _aggregate_layouts(pages: DataFrame) -> DataFrame:
    deduped_pages = first_per_key(pages.drop("cells"), ["layout", "family"], ["page"])
    text_stats = _aggregate_cell_counts(
        deduped_pages.select("layout", F.inline("tallies")), ["layout"]
    )
    page_counts = deduped_pages.groupBy("layout", "host", "tree").agg(
        F.count("*").alias("pages")
    )
    return page_counts.join(text_stats, "layout")


def _aggregate_cell_counts(cells: DataFrame, keys: list[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("chars", "link_chars"))
    stats = F.sort_array(F.collect_list(F.struct(*TextStats._fields))).alias("tallies")
    return (
        cells.groupBy(*keys, "node", "key", "is_constant")
        .agg(*sums)
        .groupBy(*keys)
        .agg(stats)
    )


def _align_layouts(layouts: DataFrame, cohort_bytes: int) -> DataFrame:
    layout_bytes = F.greatest(F.octet_length("tree"), F.lit(_MIN_LAYOUT_BYTES))
    host_bytes = F.sum(
        F.least(layout_bytes, F.lit(max(1, cohort_bytes // _MIN_LAYOUTS)))
    )
    cohort_counts = layouts.groupBy("host").agg(
        F.ceil(host_bytes / cohort_bytes).alias("cohorts")
    )
    large_hosts = materialize(cohort_counts.filter("cohorts > 1"))
    return (
        skew_join(layouts, large_hosts, ["host"], "left", spread_by="layout")
        .withColumn(
            "cohort", F.pmod(F.xxhash64("layout"), F.coalesce("cohorts", F.lit(1)))
        )
        .groupBy("host", "cohort")
        .applyInArrow(_align_cohort, "layout binary, cuts array<array<bigint>>")
    )


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells_type = pa.list_(
        pa.struct({name: dtype for name, (_, dtype) in _CELL_FIELDS.items()})
    )
    for batch in batches:
        outlines = [
            build_outline(parse_page(html.as_py()))[0] for html in batch["html"]
        ]
        yield pa.record_batch(
            {
                "host": batch["host"],
                "page": pa.array(
                    [outline.fingerprint() for outline in outlines], pa.binary()
                ),
                "tree": pa.array([outline.tree for outline in outlines], pa.string()),
                "cells": pa.array([outline.cells for outline in outlines], cells_type),
            }
        )


def _extract_block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints, texts = [], []
        for html in batch["html"]:
            outline, blocks = build_outline(parse_page(html.as_py()))
            fingerprints.append(outline.fingerprint())
            texts.append(blocks)
        batch = batch.drop_columns("html").append_column(
            "page", pa.array(fingerprints, pa.binary())
        )
        yield batch.append_column("texts", pa.array(texts, pa.list_(pa.string())))


def _assign_near_duplicate_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_counted_cell(holders: int, fillers: int, **cell_fields) -> CountedCell:
        return CountedCell(Cell(**cell_fields), holders, fillers)

    for batch in batches:
        cluster_keys = [
            compute_near_duplicate_key([to_counted_cell(**row) for row in page.as_py()])
            for page in batch["cells"]
        ]
        yield batch.select(_PAGE_KEY).append_column(
            "family", pa.array(cluster_keys, pa.int64())
        )


def _align_cohort(cohort: pa.Table) -> pa.Table:
    layouts = [
        Layout(
            row["tree"], [TextStats(**stats) for stats in row["tallies"]], row["pages"]
        )
        for row in cohort.to_pylist()
    ]
    boilerplate_masks = pa.array(
        compute_boilerplate_masks(layouts), pa.list_(pa.list_(pa.int64()))
    )
    return cohort.select(["layout"]).append_column("cuts", boilerplate_masks)
