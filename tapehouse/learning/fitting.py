"""Shared helpers for feature engineering and model training."""

import logging
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Minimal regularization to keep coefficients finite when a feature perfectly separates the classes.
_REGULARIZATION = 1e-3
_TOLERANCE = 1e-4


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble numeric and boolean columns, in order, into a ``features`` vector; nulls become 0."""
    values = (F.zeroifnull(feature.cast("double")) for feature in features.values())
    return array_to_vector(F.array(*values)).alias("features")


def clip(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return F.signum(value) * F.least(F.abs(value), F.lit(limit))


def fit_classifier(train_df: DataFrame, is_positive: Column) -> PipelineModel:
    """Fit a logistic regression that predicts ``is_positive`` from ``features``.

    If either class is missing from the training data, fall back to a constant model that predicts
    the Laplace-smoothed positive rate.
    """
    labelled = train_df.select("features", is_positive.cast("double").alias("label"))
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(is_positive)
    ).first()
    log.info(
        "Training a classifier on %d examples, %d of them positive",
        num_examples,
        num_positives,
    )
    if 0 < num_positives < num_examples:
        stages = [LogisticRegression(regParam=_REGULARIZATION, tol=_TOLERANCE)]
    else:
        rate = (num_positives + 1) / (num_examples + 2)
        stages = [
            _constant_transformer(negative_rate=1 - rate, positive_rate=rate),
            VectorAssembler(
                inputCols=["negative_rate", "positive_rate"], outputCol="probability"
            ),
        ]
    return Pipeline(stages=stages).fit(labelled)


def positive_probability() -> Column:
    """Extract the positive-class probability from the output of a ``fit_classifier`` model."""
    return vector_to_array(F.col("probability"))[1]


def fit_regression(train_df: DataFrame) -> PipelineModel:
    """Fit a least-squares regression of ``label`` on ``features``; predict 0 if given no rows."""
    stage = (
        _constant_transformer(prediction=0.0)
        if train_df.isEmpty()
        else LinearRegression(solver="normal")
    )
    return Pipeline(stages=[stage]).fit(train_df)


def _constant_transformer(**values: float) -> SQLTransformer:
    columns = ", ".join(
        f"CAST({value} AS DOUBLE) AS {name}" for name, value in values.items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
