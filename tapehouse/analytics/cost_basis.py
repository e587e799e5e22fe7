"""Realized profit per holding using the FIFO and average cost methods.

Both are usually implemented as a loop over a holding's trades. Using running sums instead lets a
skewed holding with a large share of all trades be distributed across many tasks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.analytics.holdings import HOLDING_KEY, get_position_changes
from tapehouse.operators.ordered import OrderedGroups


def compute_fifo_profit(trades: DataFrame) -> DataFrame:
    """Compute FIFO realized profit per holding.

    The n-th share bought matches the n-th share sold, whichever came first, so no explicit lot
    matching is needed. A share is unmatched exactly when its cumulative index exceeds the opposite
    side's total, and realized profit is the net cash flow excluding unmatched shares.
    """
    unsold = F.least(
        "bought", _positive_part(F.col("bought_so_far") - F.col("all_sold"))
    )
    uncovered = F.least(
        "sold", _positive_part(F.col("sold_so_far") - F.col("all_bought"))
    )
    open_shares = F.col("open_shares")
    shares = F.col("shares")
    price = F.col("price")
    return (
        _build_trade_histories(trades)
        .running_sum(bought_so_far="bought", sold_so_far="sold")
        .group_sum(all_bought="bought", all_sold="sold")
        .rows()
        .withColumn("open_shares", (unsold - uncovered).cast("int"))
        .groupBy(*HOLDING_KEY)
        .agg(
            F.least(F.sum("bought"), F.sum("sold")).alias("matched_quantity"),
            F.sum((open_shares - shares) * price).alias("realized_profit"),
            F.sum(shares).alias("open_quantity"),
            F.sum(open_shares * price).alias("open_cost"),
        )
    )


def average_cost(trades: DataFrame) -> DataFrame:
    """Compute moving average cost and realized profit per holding. Sells never open a short.

    Shares held equal the running net quantity minus its running minimum. A sell retains the same
    fraction of every earlier buy, so a buy's remaining fraction is the product of the fractions
    retained by later sells, computed as a reverse running sum of logarithms. Profit is the exact
    cash flow plus the remaining cost basis, so rounding error does not grow with turnover.
    """
    net_before = F.col("net") - F.col("shares")
    removed, price = F.col("removed"), F.col("price")
    cost = F.col("bought") * price.cast("double")
    shares_held = F.sum("bought") - F.sum(removed)
    remaining_cost = F.sum(cost * F.exp("log_left"))
    # To limit rounding error, only the smaller part of each buy (sold or held) uses floating point.
    is_mostly_sold = F.col("log_left") < math.log(0.5)
    exact_part = F.sum(
        (removed - F.when(is_mostly_sold, F.col("bought")).otherwise(0)) * price
    )
    remainder = F.when(is_mostly_sold, F.exp("log_left")).otherwise(F.expm1("log_left"))
    return (
        _build_trade_histories(trades)
        .running_sum(net="shares")
        .running_min(lowest_net_before=net_before)
        .derive(held=net_before - F.col("lowest_net_before"))
        .derive(removed=F.least("sold", "held").cast("int"))
        .remaining_sum(log_left=_log_remaining_fraction(removed, F.col("held")))
        .rows()
        .groupBy(*HOLDING_KEY)
        .agg(
            shares_held.alias("shares_held"),
            F.try_divide(remaining_cost, shares_held).alias("average_cost"),
            (exact_part.cast("double") + F.sum(cost * remainder)).alias(
                "realized_profit"
            ),
            (F.sum("sold") - F.sum(removed)).alias("uncovered_quantity"),
        )
    )


def _build_trade_histories(trades: DataFrame) -> OrderedGroups:
    valid_trades = get_position_changes(trades).filter(
        "price > 0 AND traded_at IS NOT NULL"
    )
    histories = OrderedGroups.of(
        valid_trades, HOLDING_KEY, order=("traded_at", "trade_id")
    )
    shares = F.col("shares")
    return histories.derive(bought=_positive_part(shares), sold=_positive_part(-shares))


def _positive_part(value: Column) -> Column:
    return F.greatest(value, F.lit(0))


def _log_remaining_fraction(removed: Column, held: Column) -> Column:
    # For numerical accuracy, use log1p when less than half is removed and ln otherwise.
    return (
        F.when(removed == 0, 0.0)
        .when(removed == held, -math.inf)
        .when(removed < held / 2, F.log1p(-removed / held))
        .otherwise(F.ln((held - removed) / held))
    )
