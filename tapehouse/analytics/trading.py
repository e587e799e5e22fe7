"""Monthly reports on orders, trades and accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.analytics.sectors import filter_stocks_with_sector
from tapehouse.functions.conditions import first_matching_name
from tapehouse.functions.money import AMOUNT_TOTAL
from tapehouse.functions.times import MICROS_PER_SECOND, micros_between, month_start
from tapehouse.operators.ordered import OrderedGroups
from tapehouse.operators.skew import skew_join
from tapehouse.sources.scratch import materialize


def compute_fill_rates(
    orders: DataFrame, trades: DataFrame, stocks: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute status counts, fill rate and median time to first fill by month, sector and account type.

    There are only a few very large groups, and Spark's exact ``median`` collects all of a group's
    values in one task. The median is derived from cumulative counts instead.
    """
    group_cols = ("order_month", "sector", "account_type")
    status = F.col("status")
    additive_measures = {
        "total_orders": F.count("*"),
        "filled_orders": F.count_if(status == "filled"),
        "partial_orders": F.count_if(status == "partial"),
        "cancelled_orders": F.count_if(status == "cancelled"),
        "ordered_quantity": F.sum("quantity"),
        "traded_quantity": F.zeroifnull(F.sum("filled_quantity")),
    }
    wait_histogram = materialize(
        _join_orders_with_fills(orders, trades, stocks, accounts)
        .groupBy(*group_cols, "wait")
        .agg(
            F.count("wait").alias("waits"),
            *(additive_measures[name].alias(name) for name in additive_measures),
        )
    )
    # Select the one or two wait times whose cumulative count range includes the group's midpoint.
    cumulative_count = F.col("waits_so_far")
    contains_midpoint = (F.col("all_waits") / 2).between(
        cumulative_count - F.col("waits"), cumulative_count
    )
    median_wait = F.avg(F.when(contains_midpoint, F.col("wait"))) / MICROS_PER_SECOND
    return (
        OrderedGroups.of(wait_histogram, group_cols, order=["wait"])
        .running_sum(waits_so_far="waits")
        .group_sum(all_waits="waits")
        .rows()
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in additive_measures),
            (F.sum("traded_quantity") / F.sum("ordered_quantity")).alias("fill_rate"),
            median_wait.alias("median_wait_seconds"),
        )
    )


def _join_orders_with_fills(
    orders: DataFrame, trades: DataFrame, stocks: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Enrich orders with month, sector, account type, filled quantity and ``wait`` in microseconds."""
    fills = (
        trades.filter("quantity > 0")
        .groupBy("order_id")
        .agg(
            F.sum("quantity").alias("filled_quantity"),
            F.min("traded_at").alias("first_fill_at"),
        )
    )
    enriched_orders = (
        orders.filter("quantity > 0")
        .join(fills, "order_id", "left")
        .withColumn("order_month", month_start("created_at"))
        .withColumn("wait", micros_between(F.col("created_at"), F.col("first_fill_at")))
    )
    sectors = stocks.select("symbol", "sector")
    account_types = accounts.select("account_id", "account_type")
    enriched_orders = skew_join(
        enriched_orders,
        sectors,
        ["symbol"],
        "left",
        spread_by="order_id",
        sample=orders,
    )
    return skew_join(
        enriched_orders,
        account_types,
        ["account_id"],
        "left",
        spread_by="order_id",
        sample=orders,
    )


def compute_monthly_rollup(trades: DataFrame, stocks: DataFrame) -> DataFrame:
    """Roll up monthly turnover, net buying and active accounts by symbol, sector, exchange and market."""
    levels = ["exchange", "sector", "symbol"]
    group_cols = ["trade_month", *levels]
    finest_level = first_matching_name(
        {name: F.grouping(name) == 0 for name in reversed(levels)}
    )
    side = F.col("trade_type")
    amount = F.col("total_amount")
    net_buy = F.when(side == "buy", amount).when(side == "sell", -amount)
    partial_aggs = {
        "total_trades": F.count("*"),
        "gross_amount": F.sum(amount),
        "net_buy_amount": F.sum(net_buy),
    }
    measures = {
        "total_trades": F.sum("total_trades"),
        "gross_amount": F.zeroifnull(F.sum("gross_amount")).cast(AMOUNT_TOTAL),
        "net_buy_amount": F.zeroifnull(F.sum("net_buy_amount")).cast(AMOUNT_TOTAL),
        "active_accounts": F.count_distinct("account_id"),
    }
    grouped_trades = trades.groupBy(
        month_start("traded_at").alias("trade_month"), "symbol", "account_id"
    )
    pre_aggregated = grouped_trades.agg(
        *(expr.alias(name) for name, expr in partial_aggs.items())
    )
    stock_attributes = stocks.select(*levels)
    return (
        skew_join(
            pre_aggregated,
            stock_attributes,
            ["symbol"],
            "left",
            spread_by="account_id",
            sample=trades,
        )
        .groupingSets(
            [group_cols[:depth] for depth in range(1, len(group_cols) + 1)], *group_cols
        )
        .agg(
            F.coalesce(finest_level, F.lit("market")).alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("trade_month", "level", *levels, *measures)
    )


def rank_top_accounts(
    trades: DataFrame, stocks: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top known accounts by gross amount per month and sector, with their turnover share."""
    group_cols = ["trade_month", "sector"]
    valid_trades = trades.filter("traded_at IS NOT NULL AND total_amount > 0")
    totals_by_account = materialize(
        skew_join(
            valid_trades,
            filter_stocks_with_sector(stocks),
            ["symbol"],
            "inner",
            spread_by="trade_id",
        )
        .groupBy(month_start("traded_at").alias("trade_month"), "sector", "account_id")
        .agg(
            F.count("*").alias("total_trades"),
            F.sum("total_amount").alias("total_traded_amount"),
        )
        .join(accounts.select("account_id", "account_type"), "account_id")
    )
    amount = F.col("total_traded_amount")
    turnover = totals_by_account.groupBy(*group_cols).agg(
        F.sum(amount).cast("double").alias("turnover")
    )
    # Only a rank is computed over this window, so each task can keep just its local top N.
    rank_window = Window.partitionBy(*group_cols).orderBy(amount.desc(), "account_id")
    return (
        totals_by_account.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(turnover, group_cols)
        .select(
            *group_cols,
            "place",
            "account_id",
            "account_type",
            "total_trades",
            amount,
            (amount / F.col("turnover")).alias("amount_share"),
        )
    )


def compute_cohort_retention(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly retention and traded amount per cohort (account type and first trade month)."""
    cohort_cols = ("account_type", "cohort_month")
    months_since = F.months_between("trade_month", "cohort_month").cast("int")
    return (
        trades.filter("traded_at IS NOT NULL")
        .groupBy("account_id", month_start("traded_at").alias("trade_month"))
        .agg(F.sum("total_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("trade_month").over(Window.partitionBy("account_id"))
        )
        .join(accounts, "account_id")
        .groupBy(*cohort_cols, months_since.alias("months_since"))
        .agg(F.count("*").alias("active_accounts"), F.sum("amount").alias("amount"))
        # Every member trades in the cohort's first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_accounts").over(Window.partitionBy(*cohort_cols)),
        )
        .select(
            *cohort_cols,
            "months_since",
            "cohort_size",
            "active_accounts",
            (F.col("active_accounts") / F.col("cohort_size")).alias("retention"),
            F.zeroifnull("amount").cast(AMOUNT_TOTAL).alias("traded_amount"),
        )
    )
