"""Tests for the FTRL quality classifier's update rule and accuracy on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm import quality_classifier
from tapehouse.llm.examples import sample_labelled_examples
from tapehouse.llm.quality_classifier import (
    Ftrl,
    QualityModel,
    hash_ngrams,
    train_quality_model,
)
from tapehouse.llm.queries import quality_scores, read_table, training_examples
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    make_edge_case_rows,
    generate_words,
    generate_text,
)


def test_ftrl_update_matches_hand_computed_values():
    ftrl = Ftrl(alpha=1, beta=1, l1=0.3, l2=0)
    state = np.zeros((2, 3))
    ftrl.learn(state, np.array([0, 2]), np.array([1.0, 0.5]), label=1)
    assert state.tolist() == [[-0.5, 0, -0.25], [0.25, 0, 0.0625]]
    assert ftrl.weights(state) == pytest.approx([0.2 / 1.5, 0, 0])


def test_feature_vectors_are_independent_of_batching():
    offsets, features, values = hash_ngrams(pa.array(EDGE_CASE_TEXTS))
    for text, start, stop in zip(EDGE_CASE_TEXTS, offsets, offsets[1:]):
        _, expected_features, expected_values = hash_ngrams(
            pa.array([text], pa.string())
        )
        assert features[start:stop].tolist() == expected_features.tolist()
        assert values[start:stop].tolist() == expected_values.tolist()


def test_sampling_respects_max_examples_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c"), (6, "d")]
    )
    labels_df = make_labels_df(
        spark, [(1, 0), (2, 0), (3, 1), (4, None), (5, 0), (5, 1), (9, 1), (None, 1)]
    )
    examples_df = sample_labelled_examples(docs_df, labels_df, "label").select(
        "text", "label"
    )
    assert collect_sorted_rows(examples_df) == [("", 1.0), ("a", 0.0), ("c", 1.0)]
    assert (
        0
        < sample_labelled_examples(docs_df, labels_df, "label", max_examples=2).count()
        <= 2
    )


def test_multi_learner_model_learns_word_order_and_can_be_reloaded(
    spark, tmp_path, monkeypatch
):
    def make_text(seed):
        phrase = "red fox" if seed % 2 else "fox red"
        return f" {phrase} ".join(generate_words(seed, 12))

    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_LEARNER", 100)
    docs_df = documents(spark, [(n, make_text(n)) for n in range(500)])
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(400)])
    train_quality_model(sample_labelled_examples(docs_df, labels_df, "label")).save(
        spark, f"{tmp_path}/model"
    )
    model = QualityModel.load(spark, f"{tmp_path}/model")
    scores = (
        docs_df.filter("doc_id >= 400").select("doc_id", model.score("text")).collect()
    )
    assert np.mean([(score >= 0.5) == doc_id % 2 for doc_id, score in scores]) > 0.95

    edge_case_scores = (
        documents(spark, make_edge_case_rows())
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert len(edge_case_scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in edge_case_scores
    )
    assert dict(edge_case_scores)[0] == dict(edge_case_scores)[1]


def test_score_is_one_half_without_training_examples(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(
        sample_labelled_examples(empty_df, make_labels_df(spark, []), "label")
    )
    assert collect_sorted_rows(
        documents(spark, [(1, generate_text(1, 9))]).select(model.score("text"))
    ) == [(0.5,)]
    assert empty_df.select(model.score("text")).collect() == []


def test_quality_scores_is_accurate_on_held_out_documents(
    spark, sample_corpus, sample_texts
):
    scored_rows = quality_scores(spark, sample_corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    training_texts = {
        row.text for row in training_examples(spark, sample_corpus, "quality").collect()
    }
    assert training_texts <= {
        sample_texts[row.doc_id] for row in scored_rows if not row.held_out
    }

    labels = dict(
        read_table(spark, sample_corpus, "labels").select("doc_id", "quality").collect()
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.98
    )
