"""Rank trades that pass validation but are outliers for their account or symbol.

Size, price and time are scored in standard deviations to make them comparable. Baselines use sums,
which allow partial aggregation before the shuffle. Each trade is excluded from its own baseline
(leave-one-out), and accounts or symbols with little history shrink toward a market-wide prior.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.analytics.price_series import with_market_context
from tapehouse.functions.conditions import first_matching_name
from tapehouse.operators.ordered import with_global_rank
from tapehouse.operators.skew import skew_join
from tapehouse.quality.checks import RowCheck, fails_any
from tapehouse.quality.suites import get_declared_checks
from tapehouse.sources.schemas import SIDES
from tapehouse.sources.scratch import materialize

# Weight of the market prior in an account or symbol baseline, as a pseudo-count of trades.
_PRIOR_TRADES = 5
# Lower bound on the standard deviation, in log units (0.1%).
_MIN_SPREAD = 0.001
# Null timestamps get their own hour bucket and are scored by frequency like any other hour.
_UNKNOWN_HOUR = 24


@dataclass(frozen=True)
class _FeatureStats:
    """A trade feature column with its market-wide mean and variance."""

    column: str
    mean: float
    variance: float

    def sums(self) -> dict[str, Column]:
        """Return the named aggregates that ``deviation`` requires per account or symbol."""
        centred = F.col(self.column) - self.mean
        return {
            f"{self.column}_count": F.count(centred),
            f"{self.column}_sum": F.sum(centred),
            f"{self.column}_squares": F.sum(centred * centred),
        }

    def deviation(self) -> Column:
        """Return the trade's absolute leave-one-out z-score within its group, or 0 if null."""
        count, total, sum_squares = map(F.col, self.sums())
        centred = F.col(self.column) - self.mean
        weight = count - 1 + _PRIOR_TRADES
        group_mean = (total - centred) / weight
        variance = (
            sum_squares - centred * centred + _PRIOR_TRADES * self.variance
        ) / weight - group_mean * group_mean
        stddev = F.sqrt(F.greatest(variance, F.lit(_MIN_SPREAD**2)))
        return F.zeroifnull(F.abs(centred - group_mean) / stddev)


def compute_anomaly_scores(
    trades: DataFrame, accounts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Score and rank complete, positive trades of known accounts; ``place`` 1 is most anomalous.

    ``size_score`` and ``time_score`` compare the amount and hour with the account's baseline.
    ``price_score`` compares the premium over the day's market price with the symbol's baseline.
    ``anomaly_score`` is their Euclidean norm, and ``reason`` names the largest component.
    """
    features = materialize(_build_trade_features(trades, accounts, prices))
    size_stats, premium_stats, hour_shares = _compute_market_baseline(features)
    symbol_baselines = features.groupBy("symbol").agg(
        *_alias_columns(premium_stats.sums())
    )
    account_baselines = _compute_account_baselines(features, size_stats)
    joined = skew_join(
        features, symbol_baselines, ["symbol"], "inner", spread_by="trade_id"
    )
    join_keys = ["account_id", "hour"]
    joined = skew_join(
        joined,
        account_baselines,
        join_keys,
        "left",
        spread_by="trade_id",
        sample=features,
    )

    scores = {reason: F.col(f"{reason}_score") for reason in ("size", "price", "time")}
    max_score = F.greatest(*scores.values())
    scored = joined.select(
        "trade_id",
        "account_id",
        "symbol",
        "traded_at",
        size_stats.deviation().alias("size_score"),
        premium_stats.deviation().alias("price_score"),
        _hour_rarity(hour_shares).alias("time_score"),
    ).withColumns(
        {
            "anomaly_score": F.hypot(
                F.hypot("size_score", "price_score"), "time_score"
            ),
            "reason": first_matching_name(
                {name: score == max_score for name, score in scores.items()}
            ),
        }
    )
    return with_global_rank(scored, [F.desc("anomaly_score"), "trade_id"], "place")


def _build_trade_features(
    trades: DataFrame, accounts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return eligible trades with their hour, log amount and log premium over the market price."""
    is_valid = ~fails_any(get_declared_checks(["stg_trades"], RowCheck)) & F.col(
        "trade_type"
    ).isin(*SIDES)
    trades_with_prices = with_market_context(
        trades.filter(is_valid), "traded_at", prices
    )
    account_ids = accounts.select("account_id")
    low = F.col("day_low").cast("double")
    high = F.col("day_high").cast("double")
    market_price = F.coalesce(
        F.when((low > 0) & (low <= high), (low + high) / 2), "prior_close"
    )
    return skew_join(
        trades_with_prices,
        account_ids,
        ["account_id"],
        "inner",
        spread_by="trade_id",
        sample=trades,
    ).select(
        "trade_id",
        "account_id",
        "symbol",
        "traded_at",
        F.coalesce(F.hour("traded_at"), F.lit(_UNKNOWN_HOUR)).alias("hour"),
        F.ln("total_amount").alias("log_amount"),
        (F.ln("price") - F.ln(market_price)).alias("log_premium"),
    )


def _compute_market_baseline(
    features: DataFrame,
) -> tuple[_FeatureStats, _FeatureStats, list[float]]:
    """Return market-wide size and price premium statistics, and the share of trades per hour."""
    columns = ("log_amount", "log_premium")
    moments = features.agg(
        *(F.array(F.avg(name), F.var_pop(name)) for name in columns)
    ).first()
    size_stats, premium_stats = (
        _FeatureStats(name, mean or 0.0, variance or 0.0)
        for name, (mean, variance) in zip(columns, moments, strict=True)
    )
    counts = dict(features.groupBy("hour").count().collect())
    total = max(sum(counts.values()), 1)
    return (
        size_stats,
        premium_stats,
        [counts.get(hour, 0) / total for hour in range(_UNKNOWN_HOUR + 1)],
    )


def _compute_account_baselines(
    features: DataFrame, size_stats: _FeatureStats
) -> DataFrame:
    """Count trades per account and hour, and add account-level counts and size aggregates."""
    aggregates = {"account_trades": F.count("*"), **size_stats.sums()}
    account_window = Window.partitionBy("account_id")
    return (
        features.groupBy("account_id", "hour")
        .agg(F.count("*").alias("hour_trades"), *_alias_columns(aggregates))
        .withColumns({name: F.sum(name).over(account_window) for name in aggregates})
    )


def _hour_rarity(hour_shares: list[float]) -> Column:
    """Convert the rarity of the trade's hour to the z-score with the same relative likelihood."""
    pseudo_count = _PRIOR_TRADES * F.get(F.lit(hour_shares), "hour")
    smoothed_share = (F.col("hour_trades") - 1 + pseudo_count) / (
        F.col("account_trades") - 1 + _PRIOR_TRADES
    )
    return F.sqrt(2 * F.greatest(F.ln(max(hour_shares) / smoothed_share), F.lit(0.0)))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
