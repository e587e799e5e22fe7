"""Tests that pruned, sharded BM25 search matches brute-force scoring."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm.block_max_wand import Postings, Queries, ShardSearcher
from tapehouse.llm.bm25 import Bm25, read_index, write_index
from tapehouse.llm.queries import related_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words


def count_terms(text):
    lowercased = (
        "".join(char.lower()[0] for char in word) for word in split_words(text)
    )
    return Counter(
        filter(None, (word.strip(string.punctuation) for word in lowercased))
    )


def brute_force_bm25(rows, queries, k):
    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        term: math.log1p((len(doc_terms) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(tf.total() for _, tf in doc_terms) / len(doc_terms)
    for query_id, text in dict(queries).items():
        hits, query_terms = [], count_terms(text).keys()
        for doc_id, tf in doc_terms:
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
            term_scores = [
                idf[t] * tf[t] * 2.2 / (tf[t] + length_norm)
                for t in query_terms & tf.keys()
            ]
            if term_scores and query_id is not None:
                hits.append((-round(sum(term_scores), 6), doc_id))
        for rank, (score, doc_id) in enumerate(sorted(hits)[:k], 1):
            yield query_id, rank, doc_id, -score


def search(spark, index_dir, rows, queries, ranker):
    write_index(documents(spark, rows), str(index_dir), postings_per_shard=300)
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    return ranker.search(read_index(spark, str(index_dir)), queries_df).collect()


def build_searcher(texts):
    batches = np.array_split(np.arange(len(texts)), 2)
    postings = Postings.merged(
        [Postings.of(ids, pa.array(texts).take(ids)) for ids in batches]
    )
    return postings, ShardSearcher(postings, postings.lengths.mean(), 1.2, 0.75)


def get_top_hits(searcher, terms, weights, k, threshold=0.0):
    query = Queries(np.array([0, len(terms)]), terms, weights)
    return next(searcher.top_hits(query, k, np.array([threshold])))


def get_weighted_terms(postings, text):
    query_mask = np.isin(
        postings.terms, Postings.of(np.zeros(1, int), pa.array([text])).terms
    )
    doc_freqs = postings.list_sizes[query_mask]
    idf = np.log1p((len(postings.doc_ids) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return postings.terms[query_mask], idf


@settings(deadline=None)
@given(
    st.lists(st.text("aaaabbcdefg ", min_size=1), min_size=2, max_size=80),
    st.integers(1, 5),
)
def test_prunes_only_hits_below_threshold(texts, k):
    postings, searcher = build_searcher([" ".join("a" + text) for text in texts])
    query = postings.terms, 1 / postings.list_sizes
    doc_ids, scores = get_top_hits(searcher, *query, k)
    for threshold in scores:
        pruned, _ = get_top_hits(searcher, *query, k, threshold)
        assert (
            pruned.tolist()[: sum(scores >= threshold)]
            == doc_ids[scores >= threshold].tolist()
        )


@pytest.mark.parametrize(
    "texts",
    [
        [generate_text(n % 400, 5 + n % 400) for n in range(601)],
        [f"only{n} once{n}" for n in range(100)],
        ["same " * 70_000, *["same words"] * 99],
    ],
    ids=["short and long lists", "short lists", "long lists"],
)
def test_single_shard_matches_brute_force(texts):
    postings, searcher = build_searcher(texts)
    queries = [*list(enumerate(texts))[::25], (-1, "unheard-of")]
    actual = []
    for query_id, text in queries:
        hits = zip(
            *map(
                np.ndarray.tolist,
                get_top_hits(searcher, *get_weighted_terms(postings, text), 3),
            )
        )
        actual += [(query_id, rank, *hit) for rank, hit in enumerate(hits, 1)]
    assert_same_rows(
        actual, brute_force_bm25(list(enumerate(texts)), queries, 3), tolerance=2e-6
    )


def test_threshold_skips_most_postings():
    postings, searcher = build_searcher([generate_text(n, 100) for n in range(2000)])
    terms, weights = get_weighted_terms(postings, generate_text(-1, 20))
    total_postings = postings.list_sizes[np.isin(postings.terms, terms)].sum()
    doc_ids, scores = get_top_hits(searcher, terms, weights, 10)
    searcher.postings_read = 0
    assert (
        get_top_hits(searcher, terms, weights, 10, 3 * weights.sum())[0].tolist() == []
    )
    assert searcher.postings_read == 0
    assert (
        get_top_hits(searcher, terms, weights, 10, scores[-1])[0].tolist()
        == doc_ids.tolist()
    )
    assert searcher.postings_read < total_postings / 2


def test_handles_edge_cases_and_ties_across_shards_and_query_blocks(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(n % 70, 20 + n % 70)) for n in range(200)
    ]
    queries = [
        *make_edge_case_rows(),
        *rng.sample(rows[-200:], 20),
        (999, "unheard-of ..."),
    ]
    actual = search(
        session, tmp_path / "index", rows, queries, Bm25(k=5, terms_per_block=3000)
    )
    assert len(list(tmp_path.glob("index/*/*.parquet"))) >= 16
    assert_same_rows(actual, brute_force_bm25(rows, queries, 5), tolerance=2e-6)


def test_empty_input_returns_no_hits(spark, tmp_path):
    assert search(spark, tmp_path / "a", [], [(1, "word")], Bm25()) == []
    assert search(spark, tmp_path / "b", [(1, None)], [(1, "word")], Bm25()) == []
    assert search(spark, tmp_path / "c", [(1, "word")], [], Bm25()) == []


def test_related_documents_matches_brute_force(spark, sample_corpus, sample_texts):
    queries = [row for row in sample_texts.items() if row[0] % 50 == 0]
    expected = brute_force_bm25(sample_texts.items(), queries, 10)
    assert_same_rows(
        related_documents(spark, sample_corpus).collect(), expected, tolerance=2e-6
    )
