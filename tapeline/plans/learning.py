"""Queries for training and evaluating models on the stored trades."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.models import (
    activity,
    backtest,
    direction,
    factor,
    impact,
    regimes,
    surveillance,
    trade_side,
)
from tapeline.operators import candles
from tapeline.scratch import allocate_scratch_folder
from tapeline.sources.archive import stored_trades


def learn_trade_side(spark: SparkSession, archive: str) -> DataFrame:
    """Return the last day's trades with their actual side and the side predicted from prices and timestamps only."""
    return trade_side.learn_sides(
        stored_trades(spark, archive), allocate_scratch_folder(spark, "model")
    ).predictions


def forecast_minute_activity(spark: SparkSession, archive: str) -> DataFrame:
    """Return forecast and actual next-minute trading activity per symbol for the last day."""
    return activity.learn_activity(
        stored_trades(spark, archive), allocate_scratch_folder(spark, "model")
    ).forecasts


def price_impact_fit(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each symbol's price impact by regressing one-minute returns on order flow imbalance."""
    return impact.fit_price_impact(stored_trades(spark, archive))


def cluster_market_regimes(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster all minutes with trades into four market regimes."""
    return regimes.learn_regimes(
        stored_trades(spark, archive), allocate_scratch_folder(spark, "model")
    )


def market_factor_loadings(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each symbol's loading on the common market factor of one-minute returns."""
    return factor.factor_loadings(
        candles.compute_minute_returns(
            candles.minute_candles(stored_trades(spark, archive))
        )
    )


def predict_price_direction(spark: SparkSession, archive: str) -> DataFrame:
    """Predict the probability that each symbol's next minute closes higher, training on prior days only."""
    return direction.walk_forward(stored_trades(spark, archive))


def price_direction_scorecard(spark: SparkSession, archive: str) -> DataFrame:
    """Evaluate each day's direction predictions against the base rate of minutes that close higher."""
    return direction.evaluate_predictions(predict_price_direction(spark, archive))


def detect_unusual_trading(spark: SparkSession, archive: str) -> DataFrame:
    """Return suspected pump or wash trading episodes, most anomalous first."""
    return surveillance.detect_anomalous_episodes(stored_trades(spark, archive))


def backtest_average_crossovers(spark: SparkSession, archive: str) -> DataFrame:
    """Backtest nine moving-average crossover strategies per symbol, net of fees, against buy-and-hold."""
    return backtest.backtest_crossovers(stored_trades(spark, archive)).results
