"""The SCD Type 2 account history matches applying the change feed one row at a time."""

import random
from decimal import Decimal

import pytest

from tapehouse.ingest.feeds import quarantine_of
from tapehouse.models.account_history import ACCOUNT_HISTORY, track_account_changes
from tapehouse.sources.schemas import ACCOUNT_FEED, RAW_ACCOUNTS
from tapehouse.sources.table import Table
from tests.builders import make_dataframe, store
from tests.compare import assert_same_rows
from tests.faults import stopped_at

ACCOUNTS = [("hot", "a", None, "x", Decimal(1)), ("idle", "b", "", None, None)]


def expected_account_history(feed_rows):
    versions = {key: [[key, 1, *values, None, None]] for key, *values in ACCOUNTS}
    for line_no, key, *updates in feed_rows:
        if updates[0] is None:
            continue
        history = versions.setdefault(key, [])
        old_values = history[-1][2:6] if history else [None] * 4
        new_values = [
            previous if value is None else value
            for value, previous in zip(updates, old_values)
        ]
        if new_values != old_values:
            if history:
                history[-1][-1] = line_no
            history.append([key, len(history) + 1, *new_values, line_no, None])
    return [version for history in versions.values() for version in history]


@pytest.mark.usefixtures("small_tasks")
def test_overlapping_and_interrupted_batches_write_each_version_once(spark, warehouse):
    rng = random.Random(0)
    choices = (
        [*"aaaab", None],
        [None, None, ""],
        [None, None, *"xy"],
        [None, Decimal(1)],
    )
    keys = ["hot"] * 20 + list("abcdefg")
    feed_rows = [
        (line_no, rng.choice(keys), *map(rng.choice, choices)) for line_no in range(200)
    ]

    store(warehouse, RAW_ACCOUNTS, ACCOUNTS)
    with stopped_at(Table, "_publish_merge"):
        track_account_changes(
            warehouse, make_dataframe(spark, ACCOUNT_FEED, feed_rows[:30])
        )
    track_account_changes(
        warehouse, make_dataframe(spark, ACCOUNT_FEED, feed_rows[10:] + feed_rows[-5:])
    )
    assert_same_rows(
        warehouse.read(ACCOUNT_HISTORY).collect(), expected_account_history(feed_rows)
    )
    null_name_rows = [row for row in feed_rows if row[2] is None]
    assert warehouse.read(quarantine_of(RAW_ACCOUNTS)).count() == len(null_name_rows)
