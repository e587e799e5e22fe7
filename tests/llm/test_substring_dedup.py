"""Substring deduplication keeps a repeated passage only in the first document that contains it."""

import random

from tapehouse.llm.queries import repeated_passage_removal
from tapehouse.llm.substring_dedup import remove_spans, find_duplicate_spans
from tapehouse.sql_text import load_sql
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words


def brute_force_dedup(rows, window_size):
    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    first_doc_ids = {}
    for doc_id, text in rows:
        for _, window in enumerate_windows(
            split_words(text) if doc_id is not None else []
        ):
            first_doc_ids[window] = min(doc_id, first_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for start, window in enumerate_windows(words if doc_id is not None else []):
            if first_doc_ids[window] < doc_id:
                removed_indices.update(range(start, start + window_size))
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_indices
        ], len(words), len(removed_indices)


def assert_matches_brute_force(spark, rows, window_size, **options):
    docs_df = documents(spark, rows)
    result = remove_spans(
        docs_df, find_duplicate_spans(docs_df, window_size, **options)
    ).collect()
    actual = [(row.document.doc_id, split_words(row.text), *row[2:]) for row in result]
    assert_same_rows(actual, brute_force_dedup(rows, window_size))


def test_merges_overlapping_and_adjacent_windows_into_one_span(spark):
    docs_df = documents(
        spark, [(1, "a b c d . e f g"), (2, "x a b c d\ne f g y\tb c d z\ne f g\n")]
    )
    spans_df = find_duplicate_spans(docs_df, 3)
    assert collect_sorted_rows(spans_df) == [(2, 1, 8), (2, 9, 12), (2, 13, 16)]
    deduped_df = remove_spans(docs_df, spans_df).select(
        "document.doc_id", "text", "document.n_words"
    )
    assert collect_sorted_rows(deduped_df) == [
        (1, "a b c d . e f g", "other"),
        (2, "x y\tz", "other"),
    ]


def test_deduplicates_edge_case_rows(spark):
    duplicates = [(1000 + i, text) for i, (_, text) in enumerate(make_edge_case_rows())]
    assert_matches_brute_force(
        spark,
        [*make_edge_case_rows(), *duplicates, (70, "again " * 40), (71, "again " * 2)],
        2,
    )


def test_deduplicates_repetitive_texts_in_small_batches(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(150)]
    assert_matches_brute_force(session, rows, 6, text_bytes_per_bucket=300)


def test_keeps_one_copy_of_frequent_passage(spark):
    passage = generate_text(-1, 60)
    rows = [
        (n, f"{generate_text(n, 20)} {passage * (n % 3 == 0)} end{n}")
        for n in range(2, 300)
    ]
    assert_matches_brute_force(spark, rows, 13)


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert_matches_brute_force(spark, [], 13)
    assert_matches_brute_force(
        spark, [(1, None), (2, "too short"), (3, "too short")], 13
    )


def test_query_matches_reference_sql(spark, sample_corpus):
    result_df = repeated_passage_removal(spark, sample_corpus)
    assert_matches_sql(result_df, sample_corpus, load_sql("repeated_passage_removal"))
