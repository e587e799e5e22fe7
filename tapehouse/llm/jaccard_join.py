"""Exact Jaccard similarity self-join of documents, based on word shingles.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Drop tokens that occur in only one set, then drop sets with too few tokens left to match.
3. Group the remaining sets by a rare token and materialize the token-group matrix.
4. For each set, probe the groups that contain one of its rarest tokens, and verify candidates in
   the groups whose upper bound meets the threshold.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.shingles import build_shingle_sets, text_digest
from tapehouse.llm.token_groups import SETS_PER_BLOCK, build_group_blocks, probe_groups
from tapehouse.operators.components import connected_components
from tapehouse.operators.keyed import first_per_key
from tapehouse.operators.skew import skew_join
from tapehouse.sources.scratch import materialize, materialize_with_cleanup

_TEXT_KEY = ["doc_id", "digest"]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Rows with a null text, no words or a null ``doc_id`` never match. Duplicate rows are treated as
    one document. Different texts with the same id are matched independently and are not connected
    by that id, so two components can have the same component id.
    """

    shingle_words: int = 5
    percent: int = 80
    sets_per_block: int = SETS_PER_BLOCK

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` for each row.

        ``component_id`` is the smallest ``doc_id`` in the row's connected component.
        """
        columns = "doc_id", "n_shingles", "component_id"
        return materialize_with_cleanup(
            docs.sparkSession, lambda: self._components(docs).select(*columns)
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the full row with the smallest id per component. Null ids are kept."""
        keys_to_keep = materialize_with_cleanup(
            docs.sparkSession, lambda: self._first_texts(docs)
        )
        rows = docs.filter("doc_id IS NOT NULL").select(
            F.col("doc_id").cast("bigint"), text_digest(), F.struct("*").alias("row")
        )
        matched_rows = rows.join(keys_to_keep.hint("shuffle_hash"), _TEXT_KEY, "semi")
        deduplicated = first_per_key(matched_rows, _TEXT_KEY, ["row.text"])
        return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matches ``(a, b, similarity)``, a < b, between distinct sets' representatives.

        Also returns ``(doc_id, n_shingles, representative)`` for each row. Unlike ``components``,
        both the cost and the output are quadratic in the size of a near-duplicate cluster.
        """
        membership, sets = self._linkable_sets(docs)
        matrix, queries = self._matrix_and_queries(sets)
        edges = materialize(self._open(matrix, queries, spanning=False))
        representatives = materialize(_select_representatives(membership))
        for side, other_side in ("ab", "ba"):
            edges = skew_join(
                edges,
                representatives.toDF(side, f"id_{side}"),
                [side],
                "inner",
                spread_by=other_side,
            )
        endpoints = F.least("id_a", "id_b").alias("a"), F.greatest(
            "id_a", "id_b"
        ).alias("b")
        edges = edges.select(*endpoints, "similarity").filter("a < b").distinct()
        return edges, membership.select("doc_id", "n_shingles", "representative")

    def _components(self, docs: DataFrame) -> DataFrame:
        membership, sets = self._linkable_sets(docs)
        labels = self._labels(*self._matrix_and_queries(sets)).withColumnRenamed(
            "node", "set_id"
        )
        min_doc_ids = materialize(
            labels.join(_select_representatives(membership), "set_id")
            .groupBy("component")
            .agg(F.min("representative").alias("first"))
        )
        set_components = skew_join(
            labels, min_doc_ids, ["component"], "inner", spread_by="set_id"
        )
        return skew_join(
            membership, set_components, ["set_id"], "left", spread_by="doc_id"
        ).select(
            *_TEXT_KEY,
            "n_shingles",
            F.coalesce("component", "set_id").alias("component"),
            F.coalesce("first", "representative").alias("component_id"),
        )

    def _first_texts(self, docs: DataFrame) -> DataFrame:
        canonical_docs = self._components(docs).filter("doc_id = component_id")
        text_keys = canonical_docs.groupBy("doc_id", "component").agg(
            F.min("digest").alias("digest")
        )
        return text_keys.select(*_TEXT_KEY)

    def _linkable_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's ``set_id`` and representative, and the distinct candidate sets.

        Most documents have far more unique tokens than a match allows. Counting them over twice
        the allowed fraction of the hash range is enough to prune those documents, so only the
        remaining ones need a full count.
        """
        sampled_sets = build_shingle_sets(
            docs, self.shingle_words, 2 * (100 - self.percent)
        )
        profiles = materialize(
            sampled_sets.withColumn("row", F.monotonically_increasing_id())
        )
        unique_token_counts = (
            profiles.select("row", F.explode("tokens").alias("token"))
            .groupBy("token")
            .agg(F.count("*").alias("holders"), F.min("row").alias("row"))
            .filter("holders = 1")
            .groupBy("row")
            .count()
        )
        is_eligible = (F.col("size") > 0) & F.col("doc_id").isNotNull()
        is_candidate = F.col("size") - F.zeroifnull("count") >= self._overlap_needed()
        first_row = F.min(F.struct(*_TEXT_KEY, F.col("row").alias("set_id")))
        distinct_sets = materialize(
            profiles.filter(is_eligible)
            .join(unique_token_counts, "row", "left")
            .groupBy("fingerprint")
            .agg(first_row.alias("first"), F.bool_and(is_candidate).alias("may_link"))
        )

        representative = F.when(is_eligible, F.col("first.doc_id")).otherwise(
            F.col("doc_id")
        )
        membership = skew_join(
            profiles, distinct_sets, ["fingerprint"], "left", spread_by="row"
        ).select(
            *_TEXT_KEY,
            F.col("size").alias("n_shingles"),
            F.when(is_eligible, F.col("first.set_id")).alias("set_id"),
            representative.alias("representative"),
        )
        candidate_keys = distinct_sets.filter("may_link").select("first.*")
        texts = docs.select(F.col("doc_id").cast("bigint"), text_digest(), "text")
        # The candidate keys grow with the corpus, and a shuffle hash join avoids sorting the texts.
        texts = texts.join(candidate_keys.hint("shuffle_hash"), _TEXT_KEY)
        texts = first_per_key(texts, _TEXT_KEY, ["set_id"]).selectExpr(
            "set_id AS doc_id", "text"
        )
        sets = build_shingle_sets(texts, self.shingle_words)
        sets = sets.selectExpr("doc_id AS set_id", "size", "tokens")
        return materialize(membership), materialize(
            self._rarest_first(materialize(sets))
        )

    def _rarest_first(self, sets: DataFrame) -> DataFrame:
        """Keep only tokens shared with other sets, sorted by ascending global frequency."""
        set_tokens = sets.select("set_id", "size", F.explode("tokens").alias("token"))
        shared_tokens = set_tokens.groupBy("token").count().filter("count > 1")
        sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))
        return (
            skew_join(set_tokens, shared_tokens, ["token"], "inner", spread_by="set_id")
            .repartition("set_id")
            .groupBy("set_id", "size")
            .agg(sorted_tokens["token"].alias("tokens"))
            .filter(F.size("tokens") >= self._overlap_needed())
        )

    def _matrix_and_queries(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the materialized matrix and one query row per set and group it must probe.

        Uses prefix filtering: two matching sets must share a prefix token. The prefix holds a
        set's rarest tokens, one more than the number that may go unmatched. The group key is the
        minimum hash among the tokens just after the prefix. Near duplicates share those tokens,
        while boilerplate is frequent and sorts later. For each pair of groups, the smaller one
        probes the larger.
        """
        prefix_length = (F.size("tokens") - self._overlap_needed() + 1).cast("int")
        window_length = (F.col("size") - self._overlap_needed() + 1).cast("int")
        grouped = sets.withColumn(
            "group", F.array_min(F.slice("tokens", prefix_length, window_length))
        )
        matrix = materialize(build_group_blocks(grouped, self.sets_per_block))

        group_rank = F.struct("population", "group")
        prefixes = matrix.select(group_rank.alias("own"), F.inline("members")).select(
            "own",
            "set_id",
            F.explode(F.slice("tokens", 1, prefix_length)).alias("token"),
        )
        inverted_index = prefixes.select(
            "token", F.col("own").alias("asked")
        ).distinct()
        probes = (
            skew_join(prefixes, inverted_index, ["token"], "inner", spread_by="set_id")
            .filter("own < asked OR own = asked AND own.population > 1")
            .select("set_id", "asked.group")
            .distinct()
        )
        return matrix, materialize(probes.join(sets, "set_id"))

    def _labels(self, matrix: DataFrame, queries: DataFrame) -> DataFrame:
        """Compute connected components without comparing all pairs in a near-duplicate cluster.

        The first pass probes one block per group, which connects most of a large cluster. The
        remaining members are then split into the group's largest component and the rest. In the
        second pass, queries already in that component probe only the rest.
        """
        first_blocks = matrix.filter("block = 0").withColumn("blocks", F.lit(1))
        edges = materialize(self._open(first_blocks, queries, spanning=True))
        labels = connected_components(edges)
        unprobed = matrix.filter("block > 0").select("group", F.inline("members"))
        if unprobed.isEmpty():
            return labels

        members = materialize(_with_component(unprobed, labels))
        component_sizes = members.groupBy("group", "component").count()
        largest = F.max(F.struct("count", "component"))["component"].alias("largest")
        largest_components = materialize(component_sizes.groupBy("group").agg(largest))

        def split_groups(sets: DataFrame, side: Column) -> DataFrame:
            joined = skew_join(
                sets, largest_components, ["group"], "inner", spread_by="set_id"
            )
            regrouped = joined.withColumn("side", side).withColumn(
                "group", F.xxhash64("group", "side")
            )
            return materialize(regrouped.select("group", "set_id", "size", "tokens"))

        is_in_largest = F.col("component") == F.col("largest")
        sides_to_probe = F.explode(
            F.array_distinct(F.array(F.lit(False), ~is_in_largest))
        )
        new_edges = self._open(
            materialize(
                build_group_blocks(
                    split_groups(members, is_in_largest), self.sets_per_block
                )
            ),
            split_groups(_with_component(queries, labels), sides_to_probe),
            spanning=True,
        )
        new_edges = materialize(new_edges)
        return (
            labels
            if new_edges.isEmpty()
            else connected_components(edges.union(new_edges))
        )

    def _open(self, matrix: DataFrame, queries: DataFrame, spanning: bool) -> DataFrame:
        return probe_groups(
            matrix, queries, self.percent, self.sets_per_block, spanning
        )

    def _overlap_needed(self) -> Column:
        """Return the minimum token overlap that a set of ``size`` needs to match another set."""
        return F.expr(f"({self.percent} * size + 99) div 100")


def _select_representatives(membership: DataFrame) -> DataFrame:
    return (
        membership.filter("set_id IS NOT NULL")
        .select("set_id", "representative")
        .distinct()
    )


def _with_component(sets: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = sets.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "set_id"))
