"""Join prefilters that exclude rows that cannot match a lookup from the shuffle.

When a lookup is too large to broadcast, a size-bounded Bloom filter of its keys is broadcast
instead. The filter has false positives but no false negatives, so an exact join must follow. All
lookup columns form the key, null is a valid key value, and the result is deterministic for a given
key and lookup. The lookup is read more than once, so it should be materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.conditions import all_of
from tapehouse.operators.sizes import fits_broadcast

# Four keys per 64-bit word gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4
# Past this cap, larger lookups raise the false positive rate and more rows reach the exact join.
MAX_WORDS = 2**20


def flag_candidates(df: DataFrame, lookup: DataFrame, flag_column: str) -> DataFrame:
    """Add ``flag_column``, which is false only if the row's key is definitely not in ``lookup``."""
    bloom_filter, condition = _build_bloom_filter(df, lookup)
    joined = _with_key_hash(df, lookup.columns).join(bloom_filter, condition, "left")
    return joined.select(*df.columns, F.isnotnull("_word").alias(flag_column))


def split_candidates(df: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup`` and the rest."""
    if fits_broadcast(lookup):
        filter_df = F.broadcast(
            lookup.toDF(*(f"_wanted_{key}" for key in lookup.columns))
        )
        condition = all_of(
            F.equal_null(key, f"_wanted_{key}") for key in lookup.columns
        )
    else:
        filter_df, condition = _build_bloom_filter(df, lookup)
        df = _with_key_hash(df, lookup.columns)
    candidates = df.join(filter_df, condition, "left_semi")
    unmatched = df.join(filter_df, condition, "left_anti")
    return candidates.drop("_digest"), unmatched.drop("_digest")


def filter_candidates(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return all rows whose key is in ``lookup``, possibly with some false positives."""
    return split_candidates(df, lookup)[0]


def _with_key_hash(df: DataFrame, keys: list[str]) -> DataFrame:
    # Precompute the hash; a join condition would recompute it for every reference.
    return df.withColumn("_digest", F.xxhash64(*keys))


def _build_bloom_filter(df: DataFrame, lookup: DataFrame) -> tuple[DataFrame, Column]:
    """Return a Bloom filter as a table of words, and the join condition that tests membership."""
    keys = lookup.columns
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(f"both sides must have the same types in {keys} to hash alike")
    num_words = min(lookup.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    # The low 18 bits of the hash select three bit positions; the remaining bits select the word.
    word_index = F.shiftrightunsigned("_digest", 18) % num_words
    bit_positions = (
        f"CAST(shiftright(_digest, {offset}) & 63 AS INT)" for offset in (0, 6, 12)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = (
        _with_key_hash(lookup, keys)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    return F.broadcast(bloom_filter), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
