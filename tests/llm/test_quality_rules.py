"""Tests that text statistics are exact and outlier detection is robust to masking."""

import random
from collections import Counter

import numpy as np
import pytest

from tapehouse.llm.quality_rules import evaluate_quality, filter_by_quality
from tapehouse.llm.queries import quality_rule_verdicts, read_table
from tapehouse.llm.robust_covariance import chi_square_quantile, fit_mcd
from tapehouse.sources.scratch import create_summary_df
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words


def expected_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    stats = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *stats, failed


def test_computes_statistics_for_edge_case_rows(spark):
    half_repeated = (
        f"{generate_text(3, 15)} x {generate_text(3, 15)} {generate_text(4, 29)}"
    )
    extra_texts = [
        "a\n \n \na\na \n\n \n \na",
        "a a a",
        "a a a a",
        "<#> | $%&*",
        half_repeated,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*extra_texts, "so " * 40_000, generate_text(5, 49), generate_text(5, 50)],
            100,
        ),
    ]
    results = evaluate_quality(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:7] for row in results], [expected_statistics(*row) for row in rows]
    )
    assert all(row.kept != row.base_failed and row.distance is None for row in results)


def test_mcd_is_robust_to_one_third_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 60.0], [60.0, 50.0]])
    inliers = rng.multivariate_normal([5, -5], covariance, 2000)
    points = np.vstack([inliers, rng.normal([40, -60], 2, (1000, 2))])
    rows = [
        (i, group, list(x + group)) for i, x in enumerate(points) for group in (0, 1000)
    ]
    columns = {"point_id": "bigint", "group": "bigint", "x": "array<double>"}
    estimates = fit_mcd(
        create_summary_df(spark, rows, columns).repartition(3), 2
    ).collect()
    assert len(estimates) == 2
    for row in estimates:
        inverse = [[row.inv_0_0, row.inv_0_1], [row.inv_0_1, row.inv_1_1]]
        assert [row.mean_0, row.mean_1] == pytest.approx(
            [row.group + 5, row.group - 5], abs=0.7
        )
        assert np.linalg.inv(inverse) == pytest.approx(covariance + np.eye(2), rel=0.15)


def test_chi_square_quantile_approximates_reference_value():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.833, rel=0.01)


def test_detects_outliers_per_language_and_source(spark):
    def make_article(seed):
        return generate_text(seed, random.Random(seed).randrange(60, 300))

    def make_table_text(seed):
        return " | ".join(dict.fromkeys(make_article(seed).split()))

    inliers = [(n, make_article(n), "en", "news") for n in range(120)]
    inliers += [(n, make_table_text(n), "en", None) for n in range(200, 240)]
    inliers += [
        (300, make_article(300), "en", "tiny"),
        (301, make_table_text(301), None, "news"),
    ]
    outliers = [(n, make_table_text(n), "en", "news") for n in range(400, 420)]
    outliers += [(n, make_table_text(0), "en", "news") for n in range(500, 800)]
    outliers += [
        (900, make_table_text(900), "en", "tiny"),
        (None, make_table_text(901), "en", "news"),
    ]
    assert not any(expected_statistics(*row[:2])[-1] for row in inliers + outliers)
    docs_df = documents(spark, [*inliers, inliers[0], *outliers])
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows([row[:4] for row in filtered_df.collect()], [*inliers, inliers[0]])


def test_empty_input_returns_no_results(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_quality_rule_verdicts_matches_quality_labels(
    spark, sample_corpus, sample_texts
):
    results = quality_rule_verdicts(spark, sample_corpus).collect()
    expected = [expected_statistics(*row) for row in sample_texts.items()]
    assert_same_rows([row[:7] for row in results], expected)
    labels = dict(
        read_table(spark, sample_corpus, "labels").select("doc_id", "quality").collect()
    )
    eval_rows = [row for row in results if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.99
