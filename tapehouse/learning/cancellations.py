"""Predict the cancellation probability of newly placed orders."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.analytics.price_series import with_market_context
from tapehouse.functions.times import month_start
from tapehouse.learning.fitting import (
    clip,
    feature_vector,
    fit_classifier,
    positive_probability,
)
from tapehouse.operators.skew import skew_join
from tapehouse.sources.schemas import ORDER_STATUSES
from tapehouse.sources.scratch import materialize

# Smoothing constant: an account's cancellation rate gets 50% weight at this many prior orders.
_HISTORY_WEIGHT = 20
# First and last hour of the trading day, inclusive.
_MARKET_HOURS = (9, 15)


def predict_cancel_probabilities(
    orders: DataFrame, accounts: DataFrame, prices: DataFrame, train_before: date
) -> DataFrame:
    """Train on settled orders placed before ``train_before`` and score all later settled orders.

    Labels of scored orders are returned for evaluation only and do not leak into predictions.
    """
    settled_orders = orders.filter(F.col("status").isin(*ORDER_STATUSES))
    examples = materialize(
        build_order_examples(settled_orders, accounts, prices, train_before)
    )
    return score_orders(train_cancel_model(examples), examples.filter("NOT training"))


def build_order_examples(
    orders: DataFrame, accounts: DataFrame, prices: DataFrame, train_before: date
) -> DataFrame:
    """Build ``features`` for each timestamped order using only data available at order time.

    ``training`` flags settled orders placed before ``train_before``.
    """
    status = F.col("status")
    order_date = F.col("created_at").cast("date")
    labelled_orders = orders.filter("created_at IS NOT NULL").withColumns(
        {
            "cancelled": status == "cancelled",
            "training": status.isin(*ORDER_STATUSES) & (order_date < train_before),
            "order_month": month_start("created_at"),
        }
    )
    attributes = accounts.select("account_id", "account_type", "balance")
    profiles = _compute_account_history(labelled_orders).join(
        attributes, "account_id", "left"
    )
    orders_with_prices = with_market_context(labelled_orders, "created_at", prices)
    enriched = skew_join(
        orders_with_prices,
        profiles,
        ["account_id", "order_month"],
        "left",
        spread_by="order_id",
        sample=labelled_orders,
    )
    return enriched.select(
        "order_id", "cancelled", "training", feature_vector(_build_order_features())
    )


def train_cancel_model(examples: DataFrame) -> PipelineModel:
    """Fit the cancellation classifier on the training rows from ``build_order_examples``."""
    return fit_classifier(examples.filter("training"), F.col("cancelled"))


def score_orders(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict ``cancel_probability`` for each row from ``build_order_examples``."""
    probability = positive_probability().alias("cancel_probability")
    return model.transform(examples).select("order_id", "cancelled", probability)


def _build_order_features() -> dict[str, Column]:
    side = F.col("order_type")
    premium = clip(F.ln("price") - F.ln("prior_close"), 0.1)
    # Log distance of the limit price from the prior close; positive for buys below or sells above.
    passiveness = F.when(side == "buy", -premium).when(side == "sell", premium)
    smoothed_count = F.col("earlier_orders") + _HISTORY_WEIGHT
    return {
        "patience": passiveness,
        "patience_beyond_close": F.greatest(passiveness, F.lit(0)),
        "unpriced": passiveness.isNull(),
        "selling": side == "sell",
        "size": clip(F.ln("quantity"), 10),
        "off_hours": ~F.hour("created_at").between(*_MARKET_HOURS),
        "institutional": F.col("account_type") == "institutional",
        "wealth": F.ln("balance"),
        "history_known": F.col("earlier_orders") / smoothed_count,
        "history_cancelled": F.col("earlier_cancels") / smoothed_count,
    }


def _compute_account_history(orders: DataFrame) -> DataFrame:
    """Count training orders and cancellations over all prior months, per account and month."""
    account_window = Window.partitionBy("account_id").orderBy("order_month")
    prior_months = account_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        orders.groupBy("account_id", "order_month")
        .agg(
            F.count_if("training").alias("placed"),
            F.count_if(F.col("training") & F.col("cancelled")).alias("cancels"),
        )
        .select(
            "account_id",
            "order_month",
            F.sum("placed").over(prior_months).alias("earlier_orders"),
            F.sum("cancels").over(prior_months).alias("earlier_cancels"),
        )
    )
