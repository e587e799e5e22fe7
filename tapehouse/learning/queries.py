"""Named queries that train and apply a model.

Each takes a Spark session and an input directory or warehouse root.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapehouse.defaults import ACCOUNTS_HELD_OUT_FROM, TRAIN_BEFORE
from tapehouse.learning import accounts, anomalies, cancellations, volumes
from tapehouse.sources.warehouse import open_raw_tables


def order_cancel_model(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict cancellation probabilities for orders placed on or after ``train_before``.

    The model trains on earlier orders and helps estimate how much of the order book will execute.
    Actual outcomes are included for evaluation.
    """
    tables = open_raw_tables(spark, data_dir)
    return cancellations.predict_cancel_probabilities(
        tables.orders, tables.accounts, tables.prices, train_before
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Forecast the volume of each bar on or after ``train_before`` using only earlier bars.

    Useful for order sizing. Actual and previous volumes are included for evaluation.
    """
    return volumes.forecast_volumes(
        open_raw_tables(spark, data_dir).prices, train_before
    )


def account_type_model(
    spark: SparkSession, data_dir: str, test_from: date = ACCOUNTS_HELD_OUT_FROM
) -> DataFrame:
    """Predict the probability that each account is institutional from its balance and trades.

    Suggests a type for 'unlabelled' accounts. Labelled accounts opened on or after ``test_from``
    are held out for evaluation.
    """
    tables = open_raw_tables(spark, data_dir)
    return accounts.predict_institutional_probabilities(
        tables.accounts, tables.trades, test_from
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading account's profile and its assignment to one of five segments.

    Segment IDs are arbitrary k-means cluster labels.
    """
    tables = open_raw_tables(spark, data_dir)
    return accounts.segment_accounts(tables.trades, tables.accounts)


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid trades for review by descending anomaly score, with a reason for each.

    A mistyped amount or price can pass every declared check yet still be an outlier for its
    account or symbol.
    """
    tables = open_raw_tables(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        tables.trades, tables.accounts, tables.prices
    )
