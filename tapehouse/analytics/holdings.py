"""Account positions and their market values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.analytics.price_series import get_valid_closes, get_latest_closes
from tapehouse.functions.money import VALUE_TOTAL
from tapehouse.functions.times import month_start
from tapehouse.operators.calendar import date_array, market_calendar, month_ends
from tapehouse.operators.skew import skew_join

HOLDING_KEY = ("account_id", "symbol")


def get_position_changes(trades: DataFrame) -> DataFrame:
    """Return the trades that change a position, with ``shares`` negative for sells."""
    quantity = F.col("quantity")
    shares = F.when(F.col("trade_type") == "buy", quantity).otherwise(-quantity)
    return (
        trades.filter("account_id IS NOT NULL AND symbol IS NOT NULL")
        .filter("trade_type IN ('buy', 'sell') AND quantity > 0")
        .select(*HOLDING_KEY, "traded_at", "trade_id", shares.alias("shares"), "price")
    )


def join_by_symbol(
    holdings: DataFrame, lookup: DataFrame, trades: DataFrame
) -> DataFrame:
    """Left join ``holdings`` to ``lookup`` on symbol, handling skew.

    Hot keys are sampled from ``trades``, since a widely held symbol is also heavily traded.
    """
    return skew_join(
        holdings, lookup, ["symbol"], "left", spread_by="account_id", sample=trades
    )


def compute_position_values(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute net shares, net cash, value at the latest close and total profit per holding."""
    cash_flow = -F.col("shares") * F.col("price")
    positions = (
        get_position_changes(trades)
        .filter("price > 0")
        .groupBy(*HOLDING_KEY)
        .agg(F.sum("shares").alias("net_quantity"), F.sum(cash_flow).alias("net_cash"))
    )
    net_quantity = F.col("net_quantity")
    market_value = F.when(net_quantity == 0, 0).otherwise(
        net_quantity * F.col("close_price")
    )
    return join_by_symbol(positions, get_latest_closes(prices), trades).select(
        *positions.columns,
        "price_date",
        "close_price",
        market_value.alias("market_value"),
        (F.col("net_cash") + market_value).cast(VALUE_TOTAL).alias("total_profit"),
    )


def compute_month_end_values(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each account's long and short value at every month end since its first trade.

    Valuations use the month's last market day. Trades are first netted per holding and month.
    Positions are exploded into months only after the last join, in the task that aggregates them.
    """
    valuation_dates = date_array(month_ends(market_calendar(prices)))
    positions = _build_position_intervals(trades, valuation_dates)
    is_open = F.col("position") != 0
    return (
        join_by_symbol(positions, _get_closes_as_of(prices, valuation_dates), trades)
        .withColumn(
            "month_no", F.explode(F.sequence("first_month_no", "last_month_no"))
        )
        .withColumn("value", F.col("position") * F.get("closes", "month_no"))
        .groupBy(
            "account_id", F.get(valuation_dates, "month_no").alias("valuation_date")
        )
        .agg(
            F.count_if(is_open).alias("open_positions"),
            F.count_if(is_open & F.isnull("value")).alias("unpriced_positions"),
            F.sum(F.greatest("value", F.lit(0))).cast(VALUE_TOTAL).alias("long_value"),
            F.sum(F.least("value", F.lit(0))).cast(VALUE_TOTAL).alias("short_value"),
        )
    )


def _build_position_intervals(trades: DataFrame, valuation_dates: Column) -> DataFrame:
    """Return each ``position`` of a holding with the first and last valuation index it covers."""
    trade_date = F.col("trade_date")
    valuation_index = F.size(F.filter(valuation_dates, lambda day: day < trade_date))
    window = Window.partitionBy(*HOLDING_KEY).orderBy("first_month_no")
    next_change = F.coalesce(
        F.lead("first_month_no").over(window), F.size(valuation_dates)
    )
    return (
        get_position_changes(trades)
        .withColumn("trade_date", F.col("traded_at").cast("date"))
        .filter(trade_date <= F.array_max(valuation_dates))
        .groupBy(*HOLDING_KEY, valuation_index.alias("first_month_no"))
        .agg(F.sum("shares").alias("change"))
        .withColumns(
            {"position": F.sum("change").over(window), "last_month_no": next_change - 1}
        )
    )


def _get_closes_as_of(prices: DataFrame, valuation_dates: Column) -> DataFrame:
    """Return each symbol's ``closes`` as of the valuation dates, null before its first close."""
    last_bar = F.struct(
        F.max("price_date").alias("day"),
        F.max_by("close_price", "price_date").alias("close"),
    )

    def get_close_as_of(day: Column) -> Column:
        return F.array_max(F.filter("last_bars", lambda bar: bar.day <= day)).close

    return (
        get_valid_closes(prices)
        .groupBy("symbol", month_start("price_date"))
        .agg(last_bar.alias("last_bar"))
        .groupBy("symbol")
        .agg(F.collect_list("last_bar").alias("last_bars"))
        .select("symbol", F.transform(valuation_dates, get_close_as_of).alias("closes"))
    )
