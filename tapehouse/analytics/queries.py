"""Named analytical queries. Each takes a SparkSession and an input directory or warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.analytics import (
    correlation,
    cost_basis,
    factors,
    holdings,
    indicators,
    risk,
    sectors,
    sketches,
    surveillance,
    trading,
)
from tapehouse.sources.warehouse import open_raw_tables


def rolling_price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling technical indicators for each positive close, without look-ahead.

    Includes the change from the previous close, 20- and 50-bar moving averages, the 20-bar standard
    deviation, and whether the close is a 50-bar high.
    """
    return indicators.compute_rolling_indicators(
        open_raw_tables(spark, data_dir).prices
    )


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one OHLCV bar per symbol and calendar week or month, for long-range charts."""
    return indicators.resample_bars(open_raw_tables(spark, data_dir).prices)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery dates."""
    return indicators.compute_max_drawdowns(open_raw_tables(spark, data_dir).prices)


def price_trend_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MACD line and signal line for each positive close.

    Crossovers are interpreted as trend reversals. The moving averages cover the symbol's full
    history.
    """
    return indicators.compute_macd(open_raw_tables(spark, data_dir).prices)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers per sector and day.

    Returns are measured from open to close, as in the price fact table.
    """
    tables = open_raw_tables(spark, data_dir)
    return sectors.rank_top_movers(tables.prices, tables.stocks)


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equal-weight index per sector, with base 100 and daily rebalancing.

    Unlike a mean price, it does not jump when constituents change.
    """
    tables = open_raw_tables(spark, data_dir)
    return sectors.compute_equal_weight_index(tables.prices, tables.stocks)


def sector_performance_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sector mart's trailing metrics as of each past market day.

    The mart keeps no history. This provides point-in-time values for charts and backtests, using
    only the bars dated on or before each day.
    """
    tables = open_raw_tables(spark, data_dir)
    return sectors.compute_sector_history(tables.stocks, tables.prices)


def stock_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's beta, alpha and R-squared against the mean return of all symbols.

    A beta above 1 amplifies market moves. Symbols with fewer than 30 returns are too noisy and are
    excluded.
    """
    return factors.compute_market_betas(open_raw_tables(spark, data_dir).prices)


def leading_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's loading on the first principal component of daily returns.

    ``explained_share`` measures how much of the risk is systematic and cannot be diversified away.
    """
    return factors.compute_first_principal_component(
        open_raw_tables(spark, data_dir).prices
    )


def correlated_stock_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-sector pairs with a return correlation of 0.8 or more over at least 60 days.

    Holding both adds little diversification, and either can hedge the other.
    """
    tables = open_raw_tables(spark, data_dir)
    return correlation.find_correlated_pairs(tables.prices, tables.stocks)


def comoving_stock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's peer group: its connected component in ``correlated_stock_pairs``.

    Peer groups are more granular than sectors and derive from price behaviour rather than labels.
    """
    tables = open_raw_tables(spark, data_dir)
    return correlation.assign_peer_groups(tables.prices, tables.stocks)


def account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net position, net cash flow and profit at the latest close per account and symbol.

    Closed positions are included because their cash flow contributes to profit.
    """
    tables = open_raw_tables(spark, data_dir)
    return holdings.compute_position_values(tables.trades, tables.prices)


def month_end_account_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's long and short value on every month's last market day, for statements.

    Months without trades are included, and positions with no closing price are counted separately.
    """
    tables = open_raw_tables(spark, data_dir)
    return holdings.compute_month_end_values(tables.trades, tables.prices)


def account_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's one-day 95% value at risk (VaR).

    Historical simulation assumes no distribution: every past market day is a scenario.
    ``expected_shortfall`` is the mean loss over the worst 5% of days.
    """
    tables = open_raw_tables(spark, data_dir)
    return risk.compute_value_at_risk(tables.trades, tables.prices)


def fifo_realized_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FIFO realized profit and open cost per account and symbol.

    Selling more than is held opens a short, which later buys cover. All amounts are exact.
    """
    return cost_basis.compute_fifo_profit(open_raw_tables(spark, data_dir).trades)


def average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized profit and moving average cost per share for each account and symbol.

    This method does not support shorts, so shares sold in excess of the position are reported as
    ``uncovered_quantity``.
    """
    return cost_basis.average_cost(open_raw_tables(spark, data_dir).trades)


def order_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order fill rates and fill latency per month, sector and account type.

    Statuses are counted as reported, while the fill rate and median latency are derived from
    trades.
    """
    tables = open_raw_tables(spark, data_dir)
    return trading.compute_fill_rates(
        tables.orders, tables.trades, tables.stocks, tables.accounts
    )


def monthly_trading_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly trading activity by symbol, by sector, by exchange and market-wide.

    Distinct account counts are not additive across levels, so each level has its own exact
    count.
    """
    tables = open_raw_tables(spark, data_dir)
    return trading.compute_monthly_rollup(tables.trades, tables.stocks)


def top_accounts_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by turnover for each sector and month.

    ``amount_share`` shows how concentrated a sector's turnover is among a few clients.
    """
    tables = open_raw_tables(spark, data_dir)
    return trading.rank_top_accounts(tables.trades, tables.stocks, tables.accounts)


def account_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trading retention for account cohorts defined by month of first trade.

    Each account type has its own cohorts.
    """
    tables = open_raw_tables(spark, data_dir)
    return trading.compute_cohort_retention(tables.trades, tables.accounts)


def trades_against_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with the prior close and the day's price range.

    A price outside the range indicates a booking error or an off-market trade.
    """
    tables = open_raw_tables(spark, data_dir)
    return surveillance.flag_off_market_trades(tables.trades, tables.prices)


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offsetting buys and sells made by the same account within five minutes.

    Such pairs add volume without changing a position, which is characteristic of wash trading.
    """
    return surveillance.find_round_trips(open_raw_tables(spark, data_dir).trades)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email or name, directly or transitively.

    Limits apply per owner, so the result includes each group's balance and turnover.
    """
    tables = open_raw_tables(spark, data_dir)
    return surveillance.group_linked_accounts(tables.accounts, tables.trades)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative active accounts per sector.

    Merging daily sketches avoids rereading each trade for every window that contains it.
    """
    tables = open_raw_tables(spark, data_dir)
    return sketches.estimate_active_accounts(tables.trades, tables.stocks)


def approx_trade_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of trade amounts per symbol.

    These provide per-symbol alert thresholds without sorting any symbol's trades.
    """
    return sketches.estimate_amount_quantiles(open_raw_tables(spark, data_dir).trades)


def approx_dominant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that placed at least 1% of a month's orders, with approximate counts.

    There are no false negatives, but accounts somewhat below the threshold may be included.
    """
    return sketches.find_heavy_hitter_accounts(open_raw_tables(spark, data_dir).orders)
