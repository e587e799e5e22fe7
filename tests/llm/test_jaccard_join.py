"""Tests that the Jaccard similarity join exactly matches brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tapehouse.llm.jaccard_join import JaccardJoin
from tapehouse.llm.queries import near_duplicate_components
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_words,
    generate_text,
    split_words,
)


def make_shingles(text, shingle_size):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def find_similar_pairs(rows, join):
    shingles = {
        doc_id: make_shingles(text, join.shingle_words) for doc_id, text in rows
    }
    for a, b in combinations(
        sorted(key for key in shingles if key is not None and shingles[key]), 2
    ):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        if 100 * min_size >= join.percent * max_size:
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= join.percent * (min_size + max_size - overlap):
                yield a, b, overlap / (min_size + max_size - overlap)


def brute_force_clusters(rows, join):
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b, _ in find_similar_pairs(rows, join):
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (key, len(make_shingles(text, join.shingle_words)), min(clusters[key]))
        for key, text in rows
    ]


def generate_near_duplicates(count, length, max_edits, seed):
    """Yield near-duplicates of one text, with similarities above and below the thresholds."""
    rng = random.Random(seed)
    base_words = generate_words(seed, length)
    for _ in range(count):
        words = list(base_words)
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(length)] = rng.choice(["x", "y", str(rng.random())])
        yield " ".join(words[: length - rng.randrange(6)])


def test_deduplicates_edge_case_rows(spark):
    duplicates = [
        (1000 + i, text and text.upper())
        for i, (_, text) in enumerate(make_edge_case_rows())
    ]
    rows = [
        *make_edge_case_rows(),
        *duplicates,
        (60, generate_text(1, 29_000)),
        (61, "one one"),
        (62, "one " * 9),
    ]
    join = JaccardJoin()
    docs_df = documents(spark, rows)
    expected = brute_force_clusters(rows, join)
    assert_same_rows(join.components(docs_df).collect(), expected)

    deduplicated_df = join.keep_first(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(), {row[2:] for row in expected}
    )


def test_finds_all_pairs_at_or_above_threshold(spark):
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(60, 60, 4, seed=3),
                *generate_near_duplicates(9, 20, 2, seed=4),
            ]
        )
    )
    rows += [
        (100, generate_text(9, 21)),
        (101, generate_text(9, 17)),
        (102, generate_text(9, 16)),
    ]
    join = JaccardJoin(shingle_words=2, sets_per_block=8)
    pairs_df, membership_df = join.pairs(documents(spark, rows))
    representatives = {row.representative for row in membership_df.collect()}
    expected = list(
        find_similar_pairs([row for row in rows if row[0] in representatives], join)
    )
    assert (100, 101, 0.8) in expected
    assert_same_rows(pairs_df.collect(), expected)


@pytest.mark.usefixtures("small_tasks")
def test_clusters_larger_than_block_size_stay_connected(spark):
    passage = generate_text(5, 40)
    texts = [
        *generate_near_duplicates(150, 80, 5, seed=1),
        *[generate_text(6, 30)] * 60,
        *(f"{passage} {generate_text(n, n % 12)}" for n in range(100, 150)),
        *(
            " ".join(generate_words(7, 400)[start : start + 100])
            for start in range(0, 300, 6)
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    join = JaccardJoin(3, 85, sets_per_block=4)
    assert_same_rows(
        join.components(documents(spark, rows)).collect(),
        brute_force_clusters(rows, join),
    )


def test_texts_sharing_doc_id_are_deduplicated_independently(spark):
    a, b, c = sorted(generate_text(seed, 100) for seed in range(3))
    rows = [(5, a), (5, b), (9, b), (12, f"{b} more"), (12, c), (14, f"{a} and more")]
    join = JaccardJoin()
    docs_df = documents(spark, rows)
    expected = [
        (5, 96, 5),
        (5, 96, 5),
        (9, 96, 5),
        (12, 97, 5),
        (12, 96, 12),
        (14, 98, 5),
    ]
    assert_same_rows(join.components(docs_df).collect(), expected)
    deduplicated_df = join.keep_first(docs_df).select("doc_id", "text")
    assert_same_rows(deduplicated_df.collect(), [(5, a), (5, b), (12, c)])


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_near_duplicate_components_matches_brute_force(
    spark, sample_corpus, sample_texts
):
    expected = brute_force_clusters(sample_texts.items(), JaccardJoin(4, 85))
    assert_same_rows(
        near_duplicate_components(spark, sample_corpus).collect(), expected
    )
