"""Tests for each corpus pipeline stage, using injected defects and edge-case rows."""

import numpy as np

import corpus_pipeline
from tapehouse.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_labels_df,
    make_edge_case_rows,
    generate_words,
    generate_text,
)


def write_inputs(spark, data_dir, rows, labels):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, labels).toDF("doc_id", "quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_its_injected_defects(spark, tmp_path, library_ids):
    passage = generate_text(-1, 55)
    clean = {n: generate_text(n, 100 + n % 150) for n in range(100, 300)}
    clean[100] += f"\n{passage}"
    spam = {
        n: " ".join(
            f"{word} buy" if i % 6 == 0 else word
            for i, word in enumerate(generate_words(n, 150))
        )
        for n in range(400, 460)
    }
    injected = {
        500: "### ".join(generate_words(500, 150)),
        501: clean[101],
        502: f"{clean[102]} with another ending",
        503: f"{generate_text(503, 80)} so\n{passage}\nafterwards",
    }
    rows = [*make_edge_case_rows(), *clean.items(), *spam.items(), *injected.items()]
    labels = [(n, int(n in clean)) for n in [*clean, *spam]]
    docs_df = input_df = write_inputs(spark, tmp_path, rows, labels)

    expected_ids = {13, 50, *clean, *spam, *injected}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{500}, set(spam), {501, 502}, set()]
    ):
        docs_df, expected_ids = (
            materialize(stage(spark, docs_df, str(tmp_path))),
            expected_ids - dropped_ids,
        )
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == expected_ids

    texts = {
        row.doc_id: row.text
        for row in docs_df.collect()
        if row.n_chars == len(row.text)
    }
    assert len(texts) == docs_df.count()
    assert clean.items() <= texts.items()
    assert texts[503] == f"{generate_text(503, 80)} so\nafterwards"

    token_ids = {}
    for piece in sorted(
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    ):
        token_ids.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4"))
    assert token_ids == {
        doc_id: [*library_ids(text), 1] for doc_id, text in texts.items()
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
