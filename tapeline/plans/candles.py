"""Queries for time-based candles, turnover bars, range bars and technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import candles, indicators, tape
from tapeline.operators import range_bars as ranges
from tapeline.sources.archive import stored_trades


def _load_minute_candles(spark: SparkSession, archive: str) -> DataFrame:
    return candles.minute_candles(stored_trades(spark, archive))


def minute_candles(spark: SparkSession, archive: str) -> DataFrame:
    """Return one-minute candles, ordered by symbol and minute."""
    return _load_minute_candles(spark, archive).orderBy(*candles.CANDLE_KEYS)


def candle_rollups(spark: SparkSession, archive: str) -> DataFrame:
    """Build candles for each chart resolution: 5 minutes, 15 minutes, 1 hour and 1 day."""
    return candles.build_candle_rollups(stored_trades(spark, archive))


def gap_filled_candles(spark: SparkSession, archive: str) -> DataFrame:
    """Align all symbols' candles to a shared minute grid, forward-filling the close for minutes without trades."""
    return candles.fill_gaps(_load_minute_candles(spark, archive))


def rolling_24h_ticker(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's rolling 24-hour statistics as of the end of every minute in which it traded."""
    return candles.compute_rolling_ticker(stored_trades(spark, archive))


def turnover_bars(spark: SparkSession, archive: str) -> DataFrame:
    """Build bars of approximately $100,000 in turnover each."""
    return tape.turnover_bars(stored_trades(spark, archive))


def range_bars(spark: SparkSession, archive: str) -> DataFrame:
    """Build bars that close once their price range reaches 0.5%."""
    return ranges.build_range_bars(stored_trades(spark, archive))


def moving_average_bands(spark: SparkSession, archive: str) -> DataFrame:
    """Compute Bollinger Bands (20 candles, two standard deviations) on each symbol's close prices."""
    return indicators.compute_bollinger_bands(_load_minute_candles(spark, archive))


def ema_macd(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the 12- and 26-candle EMAs, MACD and signal line on each symbol's close prices."""
    return indicators.compute_macd(_load_minute_candles(spark, archive))


def relative_strength_index(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the 14-candle relative strength index (RSI) on each symbol's close prices."""
    return indicators.compute_rsi(_load_minute_candles(spark, archive))
