"""Tests for the generic DataFrame operators on uniform and skewed keys."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tapehouse.operators.components import connected_components
from tapehouse.operators.keyed import (
    first_per_key,
    select_rows_to_insert,
    merge_by_key,
    with_surrogate_id,
)
from tapehouse.operators.ordered import OrderedGroups, with_global_rank
from tapehouse.operators.sizes import fits_broadcast
from tapehouse.operators.skew import find_hot_keys, grid_salted_join, skew_join
from tapehouse.sources.scratch import materialize, create_summary_df
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows

KEY_VALUE_COLUMNS = {"key": "string", "value": "bigint"}


@pytest.fixture
def skewed(spark):
    """Return 600 rows where a third have the key 'hot' and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN string(id % 50) END AS key"
    return spark.range(600).selectExpr("id", key_expr)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so that small shuffle partitions stay separate."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_selects_first_row_per_new_key_for_insert(spark):
    target = create_summary_df(spark, [("stored", 0)], KEY_VALUE_COLUMNS)
    batch = create_summary_df(
        spark, [("new", 2), ("stored", 9), ("new", 1), ("new", 1)], KEY_VALUE_COLUMNS
    )
    inserts = select_rows_to_insert(target, batch, ["key"], ["value"])
    assert collect_sorted_rows(inserts) == [("new", 1)]
    assert select_rows_to_insert(
        target.union(inserts), batch, ["key"], ["value"]
    ).isEmpty()


def test_first_per_key_deduplicates_before_shuffle(skewed, capsys):
    first_per_key(skewed, ["key"], ["id"]).explain()
    _, _, pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_merge_by_key_matches_null_keys(spark):
    target = create_summary_df(
        spark, [("kept", 1), ("replaced", 1), (None, 1)], KEY_VALUE_COLUMNS
    )
    batch = create_summary_df(
        spark, [("replaced", 2), ("new", 2), (None, 2)], KEY_VALUE_COLUMNS
    )
    merged = merge_by_key(target, batch, ["key"]).collect()
    assert_same_rows(merged, [("kept", 1), ("replaced", 2), ("new", 2), (None, 2)])


@pytest.mark.parametrize("threshold, scan_is_shuffled", [("20k", False), ("-1", True)])
def test_broadcastable_batch_avoids_shuffling_target_keys(
    spark, threshold, scan_is_shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    target = materialize(session.range(100_000))
    inserts = select_rows_to_insert(target, session.range(99_998, 100_002), ["id"])
    plan_nodes = get_physical_plan(inserts).partition("FileScan")[0].splitlines()
    node_above_scan = [
        node for node in plan_nodes if "Exchange" in node or "Join" in node
    ][-1]
    assert ("Exchange" in node_above_scan) == scan_is_shuffled
    assert collect_sorted_rows(inserts) == [(100_000,), (100_001,)]


def test_surrogate_ids_are_distinct_and_do_not_depend_on_partitioning(spark):
    results = [
        collect_sorted_rows(
            with_surrogate_id(
                spark.range(0, 5000, 1, num_partitions), ["id"], "new_id", above=2**40
            )
        )
        for num_partitions in (1, 7)
    ]
    ids = {new_id for _, new_id in results[0]}
    assert results[0] == results[1]
    assert len(ids) == 5000 and min(ids) > 2**40


def test_find_hot_keys_returns_none_below_threshold(skewed):
    assert find_hot_keys(skewed, ["key"]) is None


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = create_summary_df(
        spark,
        [("hot", 1), ("hot", 2), ("4", 3), (None, 4), ("x", 5)],
        KEY_VALUE_COLUMNS,
    )
    salted = skew_join(skewed, lookup, ["key"], how, spread_by="id")
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("small_tasks", "many_tasks")
def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup = skewed.groupBy("key").count().hint("merge")
    joined = skew_join(skewed, lookup, ["key"], "left", spread_by="id")
    rows = joined.select("key", "count", F.spark_partition_id().alias("task")).collect()
    assert len({row.task for row in rows if row.key == "hot"}) >= 4


@pytest.mark.usefixtures("small_tasks")
def test_split_count_scales_with_rows_per_hot_key(spark):
    df = spark.range(1200 * 80 + 400).select(
        F.expr("least(id div 80, 1200)").alias("key")
    )
    splits = find_hot_keys(df, ["key"]).with_splits(spark.range(1202).toDF("key"))
    assert dict(splits.collect()) == {
        **dict.fromkeys(range(1200), 6),
        1200: 30,
        1201: 1,
    }


@pytest.mark.usefixtures("small_tasks", "many_tasks")
@pytest.mark.parametrize("lefts, rights", [(30, 30), (2, 200), (200, 1)])
def test_grid_salted_join_distributes_high_fanout_key_across_partitions(
    spark, lefts, rights
):
    def make_join_input(id_column, hot_row_count):
        key = F.when(F.col(id_column) < hot_row_count, -1).otherwise(
            F.col(id_column) - hot_row_count
        )
        return spark.range(hot_row_count + 5).toDF(id_column).withColumn("key", key)

    left = make_join_input("x", lefts)
    right = make_join_input("y", rights)
    joined = grid_salted_join(left, right, ["key"], spread_by=("x", "y"))
    rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows([row[:3] for row in rows], left.join(right, "key").collect())
    assert len({row.task for row in rows if row.key == -1}) >= 4


def test_only_small_lookups_are_broadcast(spark, capsys):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    for row_count, is_small in ((1_000, True), (10**9, False)):
        lookup = spark.range(row_count).toDF("key")
        skew_join(df, lookup, ["key"], "left", spread_by="id").explain()
        assert fits_broadcast(lookup) == is_small
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_small


def test_skew_join_rejects_full_join_and_mismatched_key_types(spark, skewed):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, skewed, ["key"], "full", spread_by="id")
    with pytest.raises(TypeError, match="same types"):
        skew_join(skewed, spark.range(1).toDF("key"), ["key"], "left", spread_by="id")


@pytest.mark.usefixtures("small_tasks")
def test_running_aggregates_accumulate_across_hot_key_splits(skewed):
    df = skewed.withColumn("step", F.expr("bigint(pmod(hash(id), 21) - 10)"))
    result = (
        OrderedGroups.of(df, ["key"], ["id"])
        .running_sum(level="step")
        .running_min(lowest="level")
        .derive(height=F.col("level") - F.col("lowest"))
        .remaining_sum(ahead="height")
        .group_sum(total="step")
        .rows()
        .select("id", "level", "lowest", "ahead", "total")
    )

    rows_by_key = {}
    for row in sorted(df.collect()):
        rows_by_key.setdefault(row.key, []).append(row)
    expected = []
    for group in rows_by_key.values():
        running_sums = list(accumulate(row.step for row in group))
        running_mins = list(accumulate(running_sums, min))
        deltas = [total - minimum for total, minimum in zip(running_sums, running_mins)]
        for i, row in enumerate(group):
            expected.append(
                (
                    row.id,
                    running_sums[i],
                    running_mins[i],
                    sum(deltas[i:]),
                    running_sums[-1],
                )
            )
    assert_same_rows(result.collect(), expected)


@pytest.mark.usefixtures("many_tasks")
def test_global_ranks_are_consecutive_across_partitions(skewed):
    ranked = with_global_rank(skewed, [F.desc("id")], "place")
    assert len(ranked.inputFiles()) > 1
    assert collect_sorted_rows(ranked.select("place", "id")) == [
        (n + 1, 599 - n) for n in range(600)
    ]
    assert with_global_rank(skewed.filter("id < 0"), ["id"], "place").isEmpty()


@pytest.mark.usefixtures("small_tasks")
def test_connected_components_on_chain_and_star_graphs(spark):
    chain = [f"chain {n}" for n in random.Random(1).sample(range(300), 300)]
    star = [f"star {n}" for n in range(100)]
    edges = [*pairwise(chain), *((star[50], leaf) for leaf in star)]
    edges += [("x", "y"), ("y", "x"), ("alone", "alone")]
    labels = connected_components(
        create_summary_df(spark, edges, {"a": "string", "b": "string"})
    )

    nodes_by_component = {}
    for node, component in labels.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        sorted(star),
        ["x", "y"],
    ]
