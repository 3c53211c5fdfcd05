"""Trade-level queries for the ordered tape, benchmark prices and execution analysis."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs.reporting import MAIN_SYMBOL
from tapeline.operators import execution, tape
from tapeline.sources.archive import stored_trades


def time_ordered_tape(spark: SparkSession, archive: str) -> DataFrame:
    """Assign global and per-symbol row numbers to trades in time order, for replay."""
    return tape.add_tape_positions(stored_trades(spark, archive))


def running_daily_vwap(spark: SparkSession, archive: str) -> DataFrame:
    """Return each trade with its symbol's running VWAP since midnight UTC."""
    return tape.compute_running_vwap(stored_trades(spark, archive))


def hourly_vwap_twap(spark: SparkSession, archive: str) -> DataFrame:
    """Compute hourly benchmark prices: average trade price, VWAP and TWAP."""
    return execution.compute_benchmark_prices(stored_trades(spark, archive))


def taker_sweeps(spark: SparkSession, archive: str) -> DataFrame:
    """Reconstruct taker orders from their fills."""
    return execution.reconstruct_taker_sweeps(stored_trades(spark, archive))


def trade_markouts(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each trade's 5- and 60-second markouts, positive when the price moved in the taker's favour."""
    return execution.compute_markouts(stored_trades(spark, archive))


def asof_cross_price(
    spark: SparkSession, archive: str, base_symbol: str = MAIN_SYMBOL
) -> DataFrame:
    """Price all other symbols' trades in units of the base asset, using its price as of each trade."""
    return execution.compute_cross_prices(stored_trades(spark, archive), base_symbol)


def peak_trade_rate(spark: SparkSession, archive: str) -> DataFrame:
    """Find the five-second window with the most trades per symbol and day, for collector capacity planning."""
    return execution.compute_peak_trade_rates(stored_trades(spark, archive))


def effective_spread(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each symbol's hourly bid-ask spread from adjacent buys and sells, since the feeds have no quotes."""
    return execution.estimate_effective_spreads(stored_trades(spark, archive))
