"""Tests for toxicity features and model accuracy on held-out rows. Toxic texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm.examples import sample_labelled_examples
from tapehouse.llm.queries import read_table, toxicity_scores
from tapehouse.llm.toxicity import ToxicityModel, train_toxicity_model
from tapehouse.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    NormalizedWords,
    extract_dense_features,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
)

LEXICON = Lexicon(
    NormalizedWords.of(pa.array(["grumbler"])).terms()[1], np.array([0.5])
)


def test_features_match_hand_computed_values():
    text = "YOU are an Id1ot!! and a real stuuupid grumbling l.o.s.e.r"
    features = dict(
        zip(
            FEATURES,
            extract_dense_features(pa.array([text, "you"]), LEXICON)[0],
            strict=True,
        )
    )
    assert {name: value for name, value in features.items() if value} == pytest.approx(
        {
            "stem5_density": 0.0125,
            "stem5_total": 0.125,
            "stem5_strongest": 0.5,
            "insult_density": 0.3,
            "insult_total": 3,
            "insult_strongest": 1,
            "second_person_rate": 0.1,
            "second_person_proximity": 1,
            "capitals_rate": 0.1,
            "punctuation_rate": 0.2,
            "obfuscation_rate": 0.3,
            "log_words": np.log(10),
        }
    )


def test_features_are_independent_of_other_texts_in_batch():
    unbatched_features = [
        extract_dense_features(pa.array([text], pa.string()), LEXICON)[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert np.array_equal(
        extract_dense_features(pa.array(EDGE_CASE_TEXTS), LEXICON), unbatched_features
    )
    assert not np.any(unbatched_features[:4])


def test_learns_unlisted_insults_and_detects_them_at_end_of_long_text(spark, tmp_path):
    def make_text(n, length=40):
        return generate_text(n, length) + f" zorgle{'xyz'[n % 3]} blarp" * (n % 4 == 0)

    docs_df = documents(spark, [(n, make_text(n)) for n in range(400)])
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    model = train_toxicity_model(
        sample_labelled_examples(docs_df, labels_df, "label"), trees=3
    )
    model.save(spark, f"{tmp_path}/model")
    model = ToxicityModel.load(spark, f"{tmp_path}/model")

    held_out_rows = [(n, make_text(n)) for n in range(1000, 1040)] + [
        (2000, make_text(2000, 20_000))
    ]
    scores = model.score(
        documents(spark, held_out_rows + make_edge_case_rows())
    ).collect()
    assert len(scores) == len(held_out_rows + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    flagged_ids = {row.doc_id for row in scores if row.score >= 0.7}
    assert flagged_ids == {doc_id for doc_id, _ in held_out_rows if doc_id % 4 == 0}
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = train_toxicity_model(
        sample_labelled_examples(docs_df, make_labels_df(spark, labels), "label"),
        trees=1,
    )
    assert collect_sorted_rows(model.score(docs_df)) == [(1, score), (2, score)]


def test_query_is_accurate_on_held_out_documents(spark, sample_corpus):
    labels = dict(
        read_table(spark, sample_corpus, "labels").select("doc_id", "toxic").collect()
    )
    scores = toxicity_scores(spark, sample_corpus).collect()
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted for row in held_out_rows if labels[row.doc_id]]) > 0.7
    assert (
        np.mean([row.predicted for row in held_out_rows if not labels[row.doc_id]])
        < 0.03
    )
