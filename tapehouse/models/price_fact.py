"""Incremental loads, backfills and restatements for the price fact table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.times import time_literal
from tapehouse.ingest.prices import all_prices_fit, round_prices
from tapehouse.models.core import fct_daily_prices
from tapehouse.models.staging import stg_daily_prices
from tapehouse.operators.keyed import highest_id, last_per_key, with_surrogate_id
from tapehouse.sources.schemas import BAR_KEY, BAR_VALUES
from tapehouse.sources.scratch import materialize
from tapehouse.sources.table import Table

# Bars loaded directly from the archive get ids above this offset. If one collided with an id later
# assigned by the raw table, an incremental merge would overwrite it with a different bar.
ARCHIVE_ONLY_ID_OFFSET = 10**15


def filter_after_high_water_mark(
    staged_df: DataFrame, high_water: date | None
) -> DataFrame:
    """Return staged bars dated strictly after the high-water mark, or all bars if it is None."""
    # A literal date is pushed down to the Parquet scan, which skips files from earlier loads.
    return (
        staged_df
        if high_water is None
        else staged_df.filter(F.col("price_date") > high_water)
    )


def load_price_fact(
    fact: Table, staged_df: DataFrame, full_refresh: bool = False
) -> None:
    """Incrementally merge bars after the high-water mark into the fact on ``price_id``.

    Late-arriving bars and a new symbol's history are not past the mark, so they are only loaded by
    ``backfill_price_fact`` or a ``full_refresh``.
    """
    if full_refresh:
        fact.overwrite(fct_daily_prices(staged_df))
    else:
        fact.merge(
            fct_daily_prices(
                filter_after_high_water_mark(staged_df, fact.latest_date())
            )
        )


def backfill_price_fact(fact: Table, staged_df: DataFrame) -> DataFrame:
    """Append and return all staged bars missing from the fact, regardless of date.

    The ``late`` column flags bars that the incremental load would have skipped.
    """
    stored_df = fact.read()
    high_water = fact.latest_date()
    missing_df = fct_daily_prices(staged_df).join(
        stored_df.select(*BAR_KEY), list(BAR_KEY), "left_anti"
    )
    missing_df = materialize(missing_df.select(*stored_df.columns))
    fact.append(missing_df)
    is_late = F.lit(False) if high_water is None else F.col("price_date") <= high_water
    return missing_df.withColumn("late", is_late)


def merge_restatements(
    fact: Table, archived_bars: DataFrame, loaded_at: datetime
) -> None:
    """Upsert the latest vendor version of each archived bar whose prices fit the fact's schema.

    Matched bars keep their ``price_id`` and ``created_at``. Unchanged bars are excluded from the
    merge, so only monthly partitions with an actual restatement are rewritten.
    """
    valid_df = archived_bars.filter(all_prices_fit())
    latest_df = round_prices(last_per_key(valid_df, BAR_KEY, ["fetch_date"]))
    values = F.struct(*BAR_VALUES)
    stored_df = fact.read(near=archived_bars).select(
        *BAR_KEY,
        F.col("price_id").alias("id"),
        "created_at",
        values.alias("stored_values")
    )
    changes_df = materialize(
        latest_df.join(stored_df, list(BAR_KEY), "left")
        .filter(~F.equal_null("stored_values", values))
        .select("id", *BAR_KEY, *BAR_VALUES, "created_at")
    )

    max_id = max(highest_id(fact.read(), "price_id"), ARCHIVE_ONLY_ID_OFFSET)
    new_bars_df = changes_df.filter("id IS NULL").withColumn(
        "created_at", time_literal(loaded_at)
    )
    inserts_df = with_surrogate_id(new_bars_df, BAR_KEY, "id", above=max_id)
    upserts_df = changes_df.filter("id IS NOT NULL").unionByName(inserts_df)
    fact.merge(fct_daily_prices(stg_daily_prices(upserts_df)))
