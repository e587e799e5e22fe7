"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.skew import skew_join
from tapehouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the edge list ``(a, b)``. Nodes must not be null.

    Each component is identified by one of its nodes. Nodes with no edge to another are omitted.

    Each step contracts nodes into a neighbour until no edges remain. The first step picks the
    smallest neighbour, which resolves the stars and cliques that make up most link graphs. Later
    steps pick by hash, which shrinks the graph by a constant factor regardless of topology, so the
    number of steps is logarithmic in the graph size even for a long chain.
    """
    merge_history = []
    edges = _canonicalize_edges(edges)
    while not merge_history or not edges.isEmpty():
        merges = materialize(_select_min_neighbours(edges, step=len(merge_history)))
        merge_history.append(merges)
        edges = _canonicalize_edges(_relabel_edges(edges, merges))

    labels = merge_history.pop().withColumnRenamed("merged_into", "component")
    for merges in reversed(merge_history):
        labels = materialize(_propagate_labels(merges, labels))
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge's endpoints and deduplicate."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(edges.filter("a <> b").select(*endpoints).distinct())


def _select_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours for this step."""

    def ranked_node(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(step), endpoint) if step else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    min_endpoint = F.least(ranked_node("a"), ranked_node("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("candidate")
        )
        .groupBy("node")
        .agg(F.min("candidate")["node"].alias("merged_into"))
    )


def _relabel_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with the nodes they were merged into."""
    relabelled = edges
    for endpoint, other in (("a", "b"), ("b", "a")):
        targets = merges.withColumnsRenamed(
            {"node": endpoint, "merged_into": f"new_{endpoint}"}
        )
        relabelled = skew_join(
            relabelled, targets, [endpoint], "inner", spread_by=other, sample=edges
        )
    return relabelled.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))


def _propagate_labels(merges: DataFrame, labels: DataFrame) -> DataFrame:
    """Reverse one contraction step, assigning each node the component of its merge target."""
    targets = labels.withColumnRenamed("node", "merged_into")
    joined = skew_join(merges, targets, ["merged_into"], "left", spread_by="node")
    return joined.select(
        "node", F.coalesce("component", "merged_into").alias("component")
    )
