"""Trade surveillance: detect off-market executions, wash trades and linked accounts."""

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.analytics.price_series import with_market_context
from tapehouse.functions.money import AMOUNT_TOTAL, PRICE_CHANGE, percent_change
from tapehouse.functions.times import MICROS_PER_SECOND, micros_between, time_literal
from tapehouse.models.trade_marts import account_totals
from tapehouse.operators.components import connected_components
from tapehouse.operators.skew import grid_salted_join, skew_join
from tapehouse.sources.scratch import materialize


def flag_off_market_trades(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each trade's deviation from the prior close and flag prices outside the day's range."""
    low, high = F.col("day_low"), F.col("day_high")
    return with_market_context(trades, "traded_at", prices).select(
        "trade_id",
        "symbol",
        "price",
        "prior_date",
        "prior_close",
        percent_change("prior_close", "price").alias("deviation_pct"),
        F.when(low <= high, ~F.col("price").between(low, high)).alias("outside_range"),
    )


def find_round_trips(trades: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Pair buys and sells of the same account, symbol and quantity at most ``within_seconds`` apart.

    This is a bucketed range join. Time buckets are twice the maximum gap, so each sell's match
    range spans exactly two, and a buy is compared only with sells whose range overlaps its bucket.
    Each bucket is salted according to its buy count times its sell count.
    """
    max_gap_micros = within_seconds * MICROS_PER_SECOND
    join_keys = ["account_id", "symbol", "quantity"]
    valid_trades = (
        trades.filter("quantity > 0")
        .dropna(subset=[*join_keys, "traded_at"])
        .withColumn(
            "at", micros_between(time_literal(datetime.min), F.col("traded_at"))
        )
    )

    def select_side(side: str, bucket: Column) -> DataFrame:
        prefixed_cols = (
            F.col(column).alias(f"{side}_{column}")
            for column in ("trade_id", "price", "at")
        )
        return valid_trades.filter(F.col("trade_type") == side).select(
            *join_keys, *prefixed_cols, bucket.alias("slot")
        )

    def to_time_bucket(micros: Column) -> Column:
        return F.call_function("div", micros, F.lit(2 * max_gap_micros))

    last_bucket = to_time_bucket(F.col("at") + max_gap_micros)
    buys = select_side("buy", to_time_bucket(F.col("at")))
    sells = select_side("sell", F.explode(F.array(last_bucket - 1, last_bucket)))
    gap = F.col("sell_at") - F.col("buy_at")
    return (
        grid_salted_join(
            buys,
            sells,
            [*join_keys, "slot"],
            spread_by=("buy_trade_id", "sell_trade_id"),
        )
        .filter(F.abs(gap) <= max_gap_micros)
        .select(
            "buy_trade_id",
            "sell_trade_id",
            *join_keys,
            gap.alias("gap_micros"),
            (F.col("sell_price") - F.col("buy_price"))
            .cast(PRICE_CHANGE)
            .alias("price_difference"),
        )
    )


def group_linked_accounts(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Assign each account to a group linked by shared emails or names, and add the group totals."""
    members = materialize(
        _with_component(accounts).select("account_id", "balance", "component")
    )
    traded_amount = F.zeroifnull(F.sum("total_traded_amount")).cast(AMOUNT_TOTAL)
    group_totals = (
        members.join(account_totals(trades), "account_id", "left")
        .groupBy("component")
        .agg(
            F.min("account_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.zeroifnull(F.sum("balance")).alias("group_balance"),
            traded_amount.alias("group_traded_amount"),
        )
    )
    members_with_totals = skew_join(
        members, group_totals, ["component"], "inner", spread_by="account_id"
    )
    return members_with_totals.drop("component", "balance")


def _with_component(accounts: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying each account's connected component.

    Avoids pairwise account comparisons. Accounts with the same name form one graph node, and
    each email adds edges from the nodes that use it to the smallest of those nodes.
    """
    node = F.coalesce(
        F.concat(F.lit("name "), _normalize_match_key("user_name")),
        F.concat(F.lit("account "), "account_id"),
    )
    nodes = accounts.withColumns({"node": node, "email": _normalize_match_key("email")})
    nodes_with_email = nodes.filter("email IS NOT NULL")
    email_hubs = (
        nodes_with_email.groupBy("email")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last_node"))
        .filter("hub < last_node")
    )
    edges = skew_join(
        nodes_with_email, email_hubs, ["email"], "inner", spread_by="account_id"
    )
    components = connected_components(edges.select("node", "hub").toDF("a", "b"))
    labeled_nodes = skew_join(
        nodes, components, ["node"], "left", spread_by="account_id"
    )
    return labeled_nodes.withColumn("component", F.coalesce("component", "node"))


def _normalize_match_key(column: str) -> Column:
    """Trim a name or email and lowercase ASCII letters only. Return null if it is blank."""
    normalized = F.translate(
        F.trim(column), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.nullif(normalized, F.lit(""))
