"""Classify trades as buys or sells for feeds that lack the maker flag.

Taker buys push the price up, so recent price changes are predictive of the side. They are encoded as a few sign
features, and the model is the buy rate for each feature pattern: training is one aggregation and scoring is one
lookup join. Rare patterns are smoothed towards the tick rule, which predicts a buy unless the last price change
was negative.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    isnotnull,
    isnull,
    max_by,
    min_by,
    nullifzero,
    signum,
    struct,
    when,
    zeroifnull,
)

from tapeline.functions.trades import side
from tapeline.models.holdout import is_on_last_day
from tapeline.operators.joins import join_as_of
from tapeline.operators.ordered import (
    Running,
    make_balanced_slicer,
    add_running_aggregates,
)
from tapeline.schemas import TRADE_ORDER
from tapeline.scratch import materialize

log = logging.getLogger(__name__)

PATTERN_COLUMNS = ("tick", "step", "sweep", "continues_instant")

# Pseudo-count and assumed accuracy of the tick rule prior.
PRIOR_TRADES = 20
PRIOR_ACCURACY = 0.75


@dataclass(frozen=True)
class SideEvaluation:
    """Predictions and accuracy for the held-out day. `accuracy` is None if there are no trades."""

    accuracy: float | None
    tick_rule_accuracy: float | None
    predictions: DataFrame


def add_pattern_features(trades: DataFrame) -> DataFrame:
    """Add the model's feature columns. None of them depends on the maker flag.

    `step` is the sign of the price change from the previous trade, and `tick` is the latest non-zero `step`.
    `sweep` is the sign of the change from the first to the last trade in the same millisecond.
    """
    slicer = make_balanced_slicer(trades, TRADE_ORDER)
    sweeps = (
        trades.groupBy("symbol", "timestamp")
        .agg(
            signum(max_by("price", "trade_id") - min_by("price", "trade_id")).alias(
                "direction"
            )
        )
        .filter(col("direction") != 0)
        .withColumn("quote", struct("timestamp", "direction"))
    )
    trade_struct = when(isnotnull("trade_id"), struct("timestamp", "price"))
    features_df = (
        join_as_of(
            trades,
            {"sweep": sweeps},
            ["symbol"],
            slicer,
            previous=Running("last", trade_struct).before(),
        )
        .withColumns(
            {
                "step": zeroifnull(signum(col("price") - col("previous.price"))),
                "sweep": when(
                    col("sweep.timestamp") == col("timestamp"), col("sweep.direction")
                ).otherwise(0),
                "continues_instant": col("previous.timestamp").eqNullSafe(
                    col("timestamp")
                ),
            }
        )
        .drop("previous")
    )
    tick = Running("last", nullifzero("step"))
    return add_running_aggregates(
        materialize(features_df), ["symbol"], TRADE_ORDER, slicer, tick=tick
    ).fillna({"tick": 0})


def _side_label(is_buy: Column) -> Column:
    return when(is_buy, "buy").otherwise("sell")


def _score_patterns(features_df: DataFrame, model_folder: str) -> DataFrame:
    model = features_df.sparkSession.read.parquet(model_folder)
    prior_buys = PRIOR_TRADES * when(col("tick") >= 0, PRIOR_ACCURACY).otherwise(
        1 - PRIOR_ACCURACY
    )
    return (
        # The model is safe to broadcast: three signs and a boolean give at most 54 rows.
        features_df.join(broadcast(model), list(PATTERN_COLUMNS), "left")
        .withColumn(
            "p_buy",
            (zeroifnull("buys") + prior_buys) / (zeroifnull("seen") + PRIOR_TRADES),
        )
        .withColumn("predicted_side", _side_label(col("p_buy") >= 0.5))
    )


def predict_sides(trades: DataFrame, model_folder: str) -> DataFrame:
    """Add `p_buy` and `predicted_side` using a saved model. The `is_buyer_maker` column is not required."""
    return _score_patterns(add_pattern_features(trades), model_folder).select(
        *trades.columns, "p_buy", "predicted_side"
    )


def learn_sides(trades: DataFrame, model_folder: str) -> SideEvaluation:
    """Train on all days but the last, save the model to a new `model_folder`, and evaluate it on the last day."""
    examples = trades.select(
        "trade_id", "symbol", "timestamp", "price", side().alias("side")
    )
    # Keep IDs only for test rows, so that training rows are aggregated to counts before being materialized.
    is_test = is_on_last_day(examples, "timestamp")
    id_cols = [when(is_test, col(name)).alias(name) for name in ("trade_id", "symbol")]
    pattern_counts = materialize(
        add_pattern_features(examples)
        .groupBy(*id_cols, *PATTERN_COLUMNS, "side")
        .count()
    )
    train_df = pattern_counts.filter(isnull("trade_id"))
    test_df = pattern_counts.filter(isnotnull("trade_id"))
    buy_count = when(col("side") == "buy", col("count")).otherwise(0)
    model = train_df.groupBy(*PATTERN_COLUMNS).agg(
        F.sum("count").alias("seen"), F.sum(buy_count).alias("buys")
    )
    model.write.parquet(model_folder)

    scored_df = _score_patterns(test_df, model_folder)
    prediction_cols = (col("predicted_side"), _side_label(col("tick") >= 0))
    accuracy, tick_accuracy = scored_df.agg(
        *[avg((pred == col("side")).cast("int")) for pred in prediction_cols]
    ).first()
    log.info("held-out accuracy: %s; of the tick rule: %s", accuracy, tick_accuracy)
    predictions = scored_df.select(
        "trade_id", "symbol", "side", "p_buy", "predicted_side"
    )
    return SideEvaluation(accuracy, tick_accuracy, predictions)
