"""Market analytics: summaries, rankings, volatility and correlations between symbols."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import candles, correlation, market, tape
from tapeline.sources.archive import stored_trades

MIN_LINK_MINUTES = 30


def _load_minute_returns(spark: SparkSession, archive: str) -> DataFrame:
    return candles.compute_minute_returns(
        candles.minute_candles(stored_trades(spark, archive))
    )


def daily_market_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Build the end-of-day summary for each symbol."""
    return market.build_daily_summary(stored_trades(spark, archive))


def hourly_turnover_leaders(spark: SparkSession, archive: str) -> DataFrame:
    """Rank symbols by turnover within each hour."""
    return market.rank_by_hourly_turnover(stored_trades(spark, archive))


def largest_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten largest trades by notional value per symbol and day."""
    return market.largest_trades(stored_trades(spark, archive))


def order_flow_imbalance(spark: SparkSession, archive: str) -> DataFrame:
    """Compute order flow imbalance and cumulative volume delta per symbol and minute."""
    return market.compute_order_flow(stored_trades(spark, archive))


def max_drawdown(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery time."""
    return tape.compute_max_drawdown(stored_trades(spark, archive))


def realized_volatility(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's hourly realized volatility from returns between consecutive minutes."""
    return market.compute_realized_volatility(_load_minute_returns(spark, archive))


def return_correlations(spark: SparkSession, archive: str) -> DataFrame:
    """Compute correlations of minute returns for symbol pairs with at least ten overlapping observations."""
    return correlation.compute_pairwise_correlations(
        _load_minute_returns(spark, archive)
    )


def correlation_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster symbols into connected components, using strongly correlated pairs as edges."""
    symbols = stored_trades(spark, archive).select("symbol").distinct()
    correlations = correlation.compute_pairwise_correlations(
        _load_minute_returns(spark, archive), MIN_LINK_MINUTES
    )
    return correlation.cluster_symbols(symbols, correlations)
