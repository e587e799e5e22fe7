"""Tests for the ML models: holdout accuracy, data leakage and edge-case rows."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapehouse.defaults import ACCOUNTS_HELD_OUT_FROM, TRAIN_BEFORE
from tapehouse.learning import accounts, anomalies, cancellations, queries, volumes
from tapehouse.sources.inputs import InputFolder
from tapehouse.sources.schemas import RAW_TRADES
from tests.builders import make_dataframe
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def data(spark, sample_market) -> InputFolder:
    return InputFolder(spark, sample_market)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_cancellation_model_beats_base_rate_without_label_leakage(spark, data):
    scored = queries.order_cancel_model(spark, data.path).toPandas()
    sql = """SELECT avg((status = 'cancelled')::INT) FILTER (created_at < '2024-05-01'),
                    count(*) FILTER (created_at >= '2024-05-01')
             FROM raw_orders WHERE status IN ('filled', 'partial', 'cancelled')"""
    ((base_rate, holdout_count),) = run_sql(data.path, sql)[1]
    labels = scored.cancelled
    probabilities = scored.cancel_probability
    assert len(scored) == holdout_count
    assert area_under_curve(labels, probabilities) >= 0.65
    assert log_loss(labels, probabilities) < log_loss(labels, base_rate)

    is_holdout_fill = (
        f"status = 'filled' AND CAST(created_at AS DATE) >= '{TRAIN_BEFORE}'"
    )
    relabeled = data.orders.withColumn(
        "status", F.expr(f"IF({is_holdout_fill}, 'cancelled', status)")
    )
    rescored = cancellations.predict_cancel_probabilities(
        relabeled, data.accounts, data.prices, TRAIN_BEFORE
    )
    assert_same_rows(
        rescored.drop("cancelled").collect(), zip(scored.order_id, probabilities)
    )


def test_volume_forecast_beats_naive_baseline_without_lookahead(spark, data):
    scored = queries.volume_forecast(spark, data.path).toPandas()

    def log_rmse(predictions: pd.Series) -> float:
        return math.sqrt((np.log(predictions / scored.volume) ** 2).mean())

    assert log_rmse(scored.forecast_volume) <= 0.95 * log_rmse(scored.previous_volume)

    cutoff_date = date(2024, 6, 3)
    tripled_columns = {
        column: F.expr(f"IF(price_date >= '{cutoff_date}', {column} * 3, {column})")
        for column in ("volume", "close_price")
    }
    rescored = volumes.forecast_volumes(
        data.prices.withColumns(tripled_columns), TRAIN_BEFORE
    )
    columns = ["symbol", "price_date", "forecast_volume"]
    assert_same_rows(
        rescored.where(F.col("price_date") <= cutoff_date).select(*columns).collect(),
        scored.loc[scored.price_date <= cutoff_date, columns].itertuples(index=False),
    )


def test_account_type_model_separates_classes_without_label_leakage(spark, data):
    scored = queries.account_type_model(spark, data.path).toPandas()
    holdout = scored[scored.account_role == "test"]
    is_institutional = holdout.account_type == "institutional"
    assert area_under_curve(is_institutional, holdout.institutional_probability) >= 0.85

    flipped_label = F.expr(
        f"""CASE WHEN CAST(created_at AS DATE) >= '{ACCOUNTS_HELD_OUT_FROM}'
                 THEN IF(account_type = 'individual', 'institutional', 'individual')
                 ELSE account_type END"""
    )
    relabeled = data.accounts.withColumn("account_type", flipped_label)
    rescored = accounts.predict_institutional_probabilities(
        relabeled, data.trades, ACCOUNTS_HELD_OUT_FROM
    )
    assert_same_rows(
        rescored.select("account_id", "institutional_probability").collect(),
        zip(scored.account_id, scored.institutional_probability),
    )


def test_account_segmentation_converges_to_compact_clusters(spark, data):
    segmented = queries.account_segments(spark, data.path).toPandas()
    sql = """SELECT account_id, count(*), count(DISTINCT symbol), avg(ln(total_amount)),
                    avg((trade_type = 'buy')::INT)
             FROM raw_trades SEMI JOIN raw_accounts USING (account_id)
             WHERE symbol IS NOT NULL AND trade_type IN ('buy', 'sell') AND total_amount > 0
             GROUP BY account_id"""
    profiles = segmented.drop(columns="segment")
    assert_same_rows(profiles.itertuples(index=False), run_sql(data.path, sql)[1])

    features = profiles.drop(columns="account_id").to_numpy(dtype=float)
    features[:, :2] = np.log(features[:, :2])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segmented.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_injected_anomalies_rank_near_top_with_expected_reason(spark, data):
    sql = """SELECT t.* FROM raw_trades t JOIN raw_daily_prices b
                 ON b.symbol = t.symbol AND b.price_date = t.traded_at::DATE
             WHERE price BETWEEN low_price AND high_price AND trade_type = 'buy'
               AND order_id IS NOT NULL AND quantity BETWEEN 50 AND 100 AND total_amount > 0
               AND hour(traded_at) = 11 AND account_id = (SELECT mode(account_id) FROM raw_trades)
             ORDER BY trade_id LIMIT 1"""
    columns, (row,) = run_sql(data.path, sql)
    baseline = {name: value for (name, _), value in zip(columns, row)}
    injected_trades = [
        baseline
        | {"trade_id": "size", "total_amount": baseline["total_amount"] * 10_000},
        baseline | {"trade_id": "price", "price": baseline["price"] * 2},
        baseline
        | {"trade_id": "time", "traded_at": baseline["traded_at"].replace(hour=2)},
        baseline | {"trade_id": "invalid", "quantity": -1},
        baseline | {"trade_id": "undated", "traded_at": None},
    ]
    trades = data.trades.union(make_dataframe(spark, RAW_TRADES, injected_trades))
    ranked = anomalies.compute_anomaly_scores(
        trades, data.accounts, data.prices
    ).toPandas()
    ranked = ranked.sort_values("place").set_index("trade_id")

    assert list(ranked.place) == list(range(1, len(ranked) + 1))
    assert ranked.anomaly_score.is_monotonic_decreasing
    assert "invalid" not in ranked.index
    assert ranked.reason["undated"] == "time"
    assert ranked.place[baseline["trade_id"]] > 0.1 * len(ranked)
    for reason in ("size", "price", "time"):
        assert ranked.reason[reason] == reason
        assert ranked.place[reason] <= 0.02 * len(ranked)
