"""Filter out documents that are statistical outliers for their language and source.

Two fixed rules are applied first. Documents that pass are represented by five transformed
statistics and compared with a robust estimate of their group's distribution. Only built-in Spark
functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    with_squared_distance,
)
from tapehouse.llm.tasks import text_or_empty
from tapehouse.llm.words import WHITESPACE_PATTERN
from tapehouse.operators.sizes import repartition_if_small
from tapehouse.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Expected rejection rate if the features are normally distributed.
OUTLIER_RATE = 1e-6
MIN_GROUP_POINTS = 30

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3

# Maps each roughly normal feature to its scale: a difference that is negligible in any group.
_FEATURES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_dup_lines / n_words)": 0.06,
    "sqrt(n_repeat_words / n_words)": 0.12,
}


def evaluate_quality(
    docs: DataFrame,
    outlier_rate: float = OUTLIER_RATE,
    min_group_points: int = MIN_GROUP_POINTS,
) -> DataFrame:
    """Evaluate the quality rules on ``(doc_id, text, lang, source)`` rows.

    Returns ``(doc_id, *STATISTICS, base_failed, kept, distance)``, one row per input row.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with
    more than half of their words in repeated trigrams. Other documents are kept unless their
    Mahalanobis ``distance`` is too large. A source with fewer than ``min_group_points`` distinct
    vectors falls back to the language-level estimate. If the language also has too few, its
    documents are kept with a null distance.

    A null language or source is treated as a regular grouping value. Vectors are deduplicated
    before fitting, so heavily duplicated documents cannot dominate an estimate.
    """
    return _apply_quality_rules(docs, outlier_rate, min_group_points).drop("point_id")


def filter_by_quality(
    docs: DataFrame,
    outlier_rate: float = OUTLIER_RATE,
    min_group_points: int = MIN_GROUP_POINTS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with all their columns."""
    rejected = _apply_quality_rules(docs, outlier_rate, min_group_points).filter(
        "NOT kept"
    )
    join_condition = [
        docs["doc_id"].eqNullSafe(rejected["doc_id"]),
        _row_hash(docs) == rejected.point_id,
    ]
    return docs.join(rejected.hint("shuffle_hash"), join_condition, "left_anti")


def _apply_quality_rules(
    docs: DataFrame, outlier_rate: float, min_group_points: int
) -> DataFrame:
    def hash_group_key(*columns: str) -> Column:
        return F.xxhash64(
            F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))
        )

    rows = repartition_if_small(docs.select("doc_id", "text", "lang", "source")).select(
        "doc_id",
        _row_hash(docs).alias("point_id"),
        hash_group_key("lang", "source").alias("source_group"),
        hash_group_key("lang").alias("language_group"),
        text_or_empty(),
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    features_sql = ", ".join(f"{expr} / {scale}" for expr, scale in _FEATURES.items())
    doc_stats = materialize(_with_statistics(rows)).selectExpr(
        "*",
        f"{base_failed_sql} AS base_failed",
        f"if({base_failed_sql}, NULL, array({features_sql})) AS x",
    )

    group_keys = F.explode(F.array("source_group", "language_group")).alias("group")
    distinct_vectors = (
        doc_stats.filter("NOT base_failed").select(group_keys, "x").distinct()
    )
    points = materialize(distinct_vectors).withColumn("point_id", F.xxhash64("x"))
    estimates = fit_mcd(points, len(_FEATURES)).filter(
        F.col("n_points") >= min_group_points
    )

    for level in ("source", "language"):
        grouped = doc_stats.withColumn("group", F.col(f"{level}_group"))
        doc_stats = with_squared_distance(
            grouped, estimates, len(_FEATURES), f"from_{level}"
        )
    squared_distance = F.coalesce("from_source", "from_language")
    is_inlier = F.zeroifnull(squared_distance) <= chi_square_quantile(
        1 - outlier_rate, len(_FEATURES)
    )
    return doc_stats.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        (~F.col("base_failed") & is_inlier).alias("kept"),
        F.sqrt(squared_distance).alias("distance"),
        "point_id",
    )


def _row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(*(docs[name] for name in ("doc_id", "text", "lang", "source")))


def _with_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its statistics.

    Repeated n-grams are found by sorting, in ``O(n log n)`` for ``n`` words. Each n-gram is encoded
    as an integer holding its hash and position, and only those that share a hash are compared word
    by word. Each array has its own column so that higher-order functions do not recompute it.
    """
    words, lines = F.col("words"), F.col("lines")

    def get_ngram_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def encode_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram_words(start)).cast("bigint"), 32) + start

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(start)).alias("run"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return F.sequence(ngram.start, ngram.start + _REPEAT_WINDOW - 1)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    )
    candidate_codes = _filter_repeated_elements(
        F.col("codes"), lambda code: F.shiftright(code, 32)
    )
    repeated_ngrams = _filter_repeated_elements(
        F.col("windows"), lambda ngram: ngram.run
    )
    statistics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(
            F.array_distinct(
                F.flatten(F.transform(repeated_ngrams, get_word_positions))
            )
        ),
    }
    return (
        df.withColumn("words", F.array_remove(F.split("text", WHITESPACE_PATTERN), ""))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn("codes", F.sort_array(F.transform(first_words, encode_ngram)))
        .withColumn("windows", F.sort_array(F.transform(candidate_codes, decode_ngram)))
        .withColumns({name: value.cast("bigint") for name, value in statistics.items()})
        .drop("text", "words", "lines", "codes", "windows")
    )


def _filter_repeated_elements(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def has_duplicate_key(item: Column, index: Column) -> Column:
        return (key(item) == key(F.get(items, index - 1))) | (
            key(item) == key(F.get(items, index + 1))
        )

    return F.filter(items, has_duplicate_key)
