"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon used for feature extraction is learned from the training examples. To prevent label
leakage, each fold is featurized with an out-of-fold lexicon. One fold is held out from tree
training for calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    run_offsets,
    rebatch_by_text_size,
)
from tapehouse.llm.tasks import select_id_and_text
from tapehouse.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    NormalizedWords,
    extract_dense_features,
)
from tapehouse.sources.scratch import materialize, create_summary_df

NUM_FOLDS = 4
MAX_LEXICON_TERMS = 200_000

# Pseudo-count of documents used to smooth a term's toxic rate toward the base rate.
_PRIOR_DOCUMENTS = 3
_MIN_TERM_WEIGHT = 0.3
# If the holdout fold has fewer examples of either label, train and calibrate on all examples.
_MIN_CALIBRATION_EXAMPLES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of at most ``MAX_LEXICON_TERMS`` terms and a calibrated GBT pipeline."""

    lexicon: Lexicon
    pipeline: PipelineModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` per row, with the probability that the full text is toxic.

        Null text is treated as empty. A model trained on no examples scores every row as 0.
        """
        texts = select_id_and_text(docs)
        lexicon = self.lexicon
        if not self.pipeline.stages:
            return texts.select("doc_id", F.lit(0.0).alias("score"))

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                yield _featurize_batch(batch, lexicon)

        features_df = texts.mapInArrow(
            featurize, "doc_id bigint, features array<double>"
        )
        return self.pipeline.transform(_vectorize_features(features_df)).select(
            "doc_id", "score"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the lexicon as Parquet and the pipeline in Spark ML's native format."""
        entries = list(zip(self.lexicon.terms, self.lexicon.weights))
        lexicon_df = create_summary_df(
            spark, entries, {"term": "bigint", "weight": "double"}
        )
        lexicon_df.write.parquet(f"{path}/lexicon")
        self.pipeline.save(f"{path}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        columns = spark.read.parquet(f"{path}/lexicon").toArrow().columns
        lexicon = Lexicon(*(column.to_numpy() for column in columns))
        return cls(lexicon, PipelineModel.load(f"{path}/pipeline"))


def train_toxicity_model(
    examples: DataFrame, trees: int = 15, max_depth: int = 3
) -> ToxicityModel:
    """Train a model on ``(draw, text, label)`` rows from ``sample_labelled_examples``."""
    folds_df = examples.select(
        F.pmod("draw", F.lit(NUM_FOLDS)).alias("fold"), "label", "text"
    )
    *fold_lexicons, lexicon = _learn_lexicons(folds_df)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, batch in _split_by_fold(batches):
            yield _featurize_batch(batch, fold_lexicons[fold])

    features_df = folds_df.mapInArrow(
        featurize, "fold bigint, label double, features array<double>"
    )
    # The trees sample rows to choose split points, so sort to keep training deterministic.
    vectors_df = _vectorize_features(
        materialize(features_df.orderBy("features").coalesce(NUM_FOLDS))
    )
    holdout_counts = vectors_df.filter("fold = 0").groupBy("label").count().collect()
    if sum(count >= _MIN_CALIBRATION_EXAMPLES for _, count in holdout_counts) == 2:
        train_df = vectors_df.filter("fold > 0")
        calibration_df = vectors_df.filter("fold = 0")
    elif vectors_df.isEmpty():
        return ToxicityModel(lexicon, PipelineModel([]))
    else:
        train_df = calibration_df = vectors_df

    gbt = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, maxBins=128, stepSize=0.2, seed=0
    )
    gbt_model = gbt.fit(train_df)
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    calibration_model = isotonic.fit(gbt_model.transform(calibration_df))
    return ToxicityModel(lexicon, PipelineModel([gbt_model, calibration_model]))


def _learn_lexicons(folds_df: DataFrame) -> list[Lexicon]:
    """Return an out-of-fold lexicon per fold, followed by their mean, which has the same scale.

    A weight is the term's smoothed toxic rate, rescaled so the base rate is 0 and all-toxic is 1.
    """
    base_rate = min(folds_df.agg(F.avg("label")).first()[0] or 0.0, 0.99)

    def out_of_fold_weight(fold: int) -> Column:
        def sum_other_folds(column: str) -> Column:
            return F.sum(F.when(F.col("fold") != fold, F.col(column)).otherwise(0))

        excess_toxic = sum_other_folds("toxic") - base_rate * sum_other_folds(
            "documents"
        )
        weight = excess_toxic / (
            (sum_other_folds("documents") + _PRIOR_DOCUMENTS) * (1 - base_rate)
        )
        return F.when(weight >= _MIN_TERM_WEIGHT, weight).otherwise(0.0)

    table = (
        folds_df.mapInArrow(
            _count_terms, "fold int, term bigint, documents bigint, toxic double"
        )
        .groupBy("term")
        .agg(F.array(*map(out_of_fold_weight, range(NUM_FOLDS))).alias("weights"))
        .filter(F.array_max("weights") > 0)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(MAX_LEXICON_TERMS)
        .toArrow()
    )
    weights = (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FOLDS)
    )
    terms = table["term"].to_numpy()
    return [Lexicon(terms[w > 0], w[w > 0]) for w in [*weights.T, weights.mean(axis=1)]]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fold, batch in _split_by_fold(batches):
        normalized = NormalizedWords.of(batch["text"])
        labels = batch["label"].to_numpy()
        row_indices = offsets_to_row_indices(normalized.words.offsets)
        for hashes in normalized.terms():
            terms, codes = np.unique(hashes, return_inverse=True)
            pairs = np.sort(codes[normalized.words.codes] * len(labels) + row_indices)
            term_codes, doc_indices = np.divmod(
                pairs[run_offsets(pairs)[:-1]], len(labels)
            )
            yield pa.record_batch(
                {
                    "fold": np.full(len(terms), fold, np.int32),
                    "term": terms,
                    "documents": np.bincount(term_codes, minlength=len(terms)),
                    "toxic": np.bincount(
                        term_codes, labels[doc_indices], len(terms)
                    ).astype(float),
                }
            )


def _split_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for fold in range(NUM_FOLDS):
            for fold_batch in rebatch_by_text_size(
                [batch.filter(batch["fold"].to_numpy() == fold)]
            ):
                yield fold, fold_batch


def _featurize_batch(batch: pa.RecordBatch, lexicon: Lexicon) -> pa.RecordBatch:
    values = extract_dense_features(batch["text"], lexicon).ravel()
    features = to_list_array(np.arange(batch.num_rows + 1) * len(FEATURES), values)
    return batch.drop_columns("text").append_column("features", features)


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
