"""Classify and segment accounts by trading behaviour."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.learning.fitting import (
    clip,
    feature_vector,
    fit_classifier,
    positive_probability,
)
from tapehouse.sources.schemas import ACCOUNT_TYPES
from tapehouse.sources.scratch import materialize

# Log values beyond these limits are data entry errors; clip them so they do not dominate the mean.
_LOG_QUANTITY_LIMIT = 10
_LOG_AMOUNT_LIMIT = 16


def predict_institutional_probabilities(
    accounts: DataFrame, trades: DataFrame, test_from: date
) -> DataFrame:
    """Predict the probability that each account is institutional from its balance and trades."""
    examples = materialize(build_account_examples(accounts, trades, test_from))
    return score_accounts(train_type_model(examples), examples)


def build_account_examples(
    accounts: DataFrame, trades: DataFrame, test_from: date
) -> DataFrame:
    """Build each account's ``features`` and assign its dataset split in ``account_role``.

    Accounts with a valid type form the training set, except those opened on or after
    ``test_from``, which are held out for evaluation.
    """
    trade_stats = trades.groupBy("account_id").agg(
        F.count("*").alias("total_trades"),
        F.avg(clip(F.ln("quantity"), _LOG_QUANTITY_LIMIT)).alias("usual_quantity"),
        F.avg(clip(F.ln("total_amount"), _LOG_AMOUNT_LIMIT)).alias("usual_amount"),
    )
    features = {
        "funded": F.col("balance") > 0,
        "wealth": F.ln("balance"),
        "activity": F.log1p("total_trades"),
        "has_quantities": F.isnotnull("usual_quantity"),
        "usual_quantity": F.col("usual_quantity"),
        "has_amounts": F.isnotnull("usual_amount"),
        "usual_amount": F.col("usual_amount"),
    }
    split = F.when(F.col("created_at").cast("date") >= test_from, "test").otherwise(
        "train"
    )
    role = F.when(F.col("account_type").isin(*ACCOUNT_TYPES), split).otherwise(
        "unlabelled"
    )
    return accounts.join(trade_stats, "account_id", "left").select(
        "account_id",
        "account_type",
        role.alias("account_role"),
        feature_vector(features),
    )


def train_type_model(examples: DataFrame) -> PipelineModel:
    """Fit the account type classifier on the 'train' rows from ``build_account_examples``."""
    train_df = examples.filter("account_role = 'train'")
    return fit_classifier(train_df, F.col("account_type") == "institutional")


def score_accounts(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict ``institutional_probability`` for each row from ``build_account_examples``."""
    probability = positive_probability().alias("institutional_probability")
    return model.transform(examples).select(
        "account_id", "account_type", "account_role", probability
    )


def build_trading_profiles(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate trade count, distinct symbols, mean log amount and buy share per known account."""
    return (
        trades.filter(
            "symbol IS NOT NULL AND trade_type IN ('buy', 'sell') AND total_amount > 0"
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("total_trades"),
            F.count_distinct("symbol").alias("distinct_symbols"),
            F.avg(F.ln("total_amount")).alias("mean_log_amount"),
            F.avg((F.col("trade_type") == "buy").cast("double")).alias("buy_share"),
        )
        .join(accounts, "account_id", "left_semi")
    )


def segment_accounts(
    trades: DataFrame, accounts: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return trading profiles with a ``segment`` assigned by k-means on standardized features."""
    profiles = materialize(build_trading_profiles(trades, accounts))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = {
        "activity": F.ln("total_trades"),
        "breadth": F.ln("distinct_symbols"),
        "size": F.col("mean_log_amount"),
        "buying": F.col("buy_share"),
    }
    examples = profiles.select("*", feature_vector(features))
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="point")
    kmeans = KMeans(
        k=num_segments,
        featuresCol="point",
        predictionCol="segment",
        tol=0.01,
        maxIter=50,
        seed=seed,
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(examples)
    return model.transform(examples).select(*profiles.columns, "segment")
