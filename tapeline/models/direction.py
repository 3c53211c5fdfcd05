"""Predict whether a symbol's next minute closes higher, with daily walk-forward retraining and evaluation.

The classifier is linear discriminant analysis (LDA), whose sufficient statistics are sums of pairwise products.
These are aggregated once per day and summed over each day's training window, so the entire walk-forward run takes
one pass over the candles instead of one per day.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    log,
    pandas_udf,
    tanh,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tapeline.functions.times import MINUTE, shift_time, utc_date
from tapeline.functions.trades import bought, notional
from tapeline.operators.candles import CANDLE_KEYS, minute_candles
from tapeline.operators.joins import join_lookup
from tapeline.operators.spans import add_lagged_values
from tapeline.scratch import materialize

TRAINING_DAYS = 30
FEATURES = (
    "move",
    "market_move",
    "close_over_vwap",
    "close_in_range",
    "volume_imbalance",
    "trade_imbalance",
)

# Log returns are soft-clipped at about this scale so that an off-market trade cannot distort the fit.
_TYPICAL_MOVE = 0.002
_RIDGE = 1.0

# Minute returns are mostly noise. Coefficients are shrunk by half at this number of training minutes.
_SHRINKAGE_MINUTES = 500


def _tanh_log_return(price: Column, base_price: Column) -> Column:
    return tanh(log(try_divide(price, base_price)) / _TYPICAL_MOVE)


def _build_examples(trades: DataFrame) -> DataFrame:
    """Build the `FEATURES`, all in [-1, 1], and the next-close label `went_up` for each traded minute."""
    sums = {
        "turnover": notional(),
        "buy_volume": bought("quantity"),
        "buys": bought(lit(1)),
    }
    candles = add_lagged_values(
        minute_candles(trades, **sums), ["symbol"], "minute", MINUTE, previous="close"
    )
    close = col("close")
    high = col("high")
    low = col("low")
    candles = materialize(
        candles.withColumn("move", _tanh_log_return(close, col("previous")))
    )
    market_returns = candles.groupBy("minute").agg(avg("move").alias("market_move"))
    next_closes = candles.select(
        "symbol",
        shift_time("minute", -MINUTE).alias("minute"),
        close.alias("next_close"),
    )
    return (
        candles.join(next_closes, list(CANDLE_KEYS), "left")
        .join(market_returns, "minute")
        .withColumns(
            {
                "close_over_vwap": _tanh_log_return(
                    close, col("turnover") / col("volume")
                ),
                "close_in_range": try_divide(2 * close - high - low, high - low),
                "volume_imbalance": 2 * col("buy_volume") / col("volume") - 1,
                "trade_imbalance": 2 * col("buys") / col("trades") - 1,
            }
        )
        .select(*CANDLE_KEYS, *FEATURES, (col("next_close") > close).alias("went_up"))
        .fillna(0.0, list(FEATURES))
    )


def _fit_discriminant(products: np.ndarray) -> np.ndarray:
    """Fit the log-odds intercept and weights from the summed pairwise products of (1, label, features)."""
    size = len(FEATURES) + 2
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = products
    gram += np.triu(gram, 1).T
    # Add one pseudo-observation per class at the origin to keep the estimates finite.
    n_up = gram[0, 1] + 1
    n_down = gram[0, 0] - gram[0, 1] + 1
    up_mean = gram[1, 2:] / n_up
    down_mean = (gram[0, 2:] - gram[1, 2:]) / n_down
    scatter = (
        gram[2:, 2:]
        - n_up * np.outer(up_mean, up_mean)
        - n_down * np.outer(down_mean, down_mean)
    )
    weights = np.linalg.solve(
        (scatter + _RIDGE * np.eye(size - 2)) / (n_up + n_down), up_mean - down_mean
    )
    intercept = np.log(n_up / n_down) - weights @ (up_mean + down_mean) / 2
    shrinkage_factor = gram[0, 0] / (gram[0, 0] + _SHRINKAGE_MINUTES)
    return shrinkage_factor * np.concatenate(([intercept], weights))


def _fit_daily_models(examples: DataFrame, training_days: int) -> DataFrame:
    """Fit one model per day on the labelled examples of the preceding `training_days`, if there are any."""

    def fit(products: pd.Series) -> pd.Series:
        return products.map(_fit_discriminant)

    label = col("went_up").cast("double")
    pairs = list(
        combinations_with_replacement([lit(1.0), label, *map(col, FEATURES)], 2)
    )
    product_cols = [f"product_{i}" for i in range(len(pairs))]
    train_window = Window.orderBy(unix_date("trade_date")).rangeBetween(
        -training_days, -1
    )
    products = col("products")
    weights = col("weights")
    return (
        examples.groupBy("trade_date")
        .agg(
            *[
                F.sum(when(label.isNotNull(), a * b)).alias(name)
                for name, (a, b) in zip(product_cols, pairs)
            ]
        )
        # The unpartitioned window is safe because there is only one row per day.
        .select(
            "trade_date",
            array(
                *[zeroifnull(F.sum(name).over(train_window)) for name in product_cols]
            ).alias("products"),
        )
        .where(products[0] > 0)
        .withColumn("weights", pandas_udf(fit, "array<double>")(products))
        .select(
            "trade_date",
            products[0].cast("long").alias("training_minutes"),
            (products[1] / products[0]).alias("base_rate"),
            *[
                weights[i].alias(f"weight_{name}")
                for i, name in enumerate(("intercept", *FEATURES))
            ],
        )
    )


def walk_forward(trades: DataFrame, training_days: int = TRAINING_DAYS) -> DataFrame:
    """Predict the next-minute direction for each traded minute, using a model trained only on earlier days.

    `went_up` is null if the symbol did not trade in the next minute. `base_rate` is the fraction of positive
    training labels and serves as the baseline forecast. Days without training data are omitted.
    """
    examples = materialize(_build_examples(trades)).withColumn(
        "trade_date", utc_date("minute")
    )
    log_odds = sum(
        (col(f"weight_{name}") * col(name) for name in FEATURES),
        col("weight_intercept"),
    )
    return (
        join_lookup(
            examples, _fit_daily_models(examples, training_days), ["trade_date"]
        )
        .withColumns({"p_up": 1 / (1 + exp(-log_odds)), "predicted_up": log_odds >= 0})
        .select(
            *CANDLE_KEYS,
            "trade_date",
            "p_up",
            "predicted_up",
            "went_up",
            "base_rate",
            "training_minutes",
        )
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute daily accuracy and Brier score for the `walk_forward` predictions and the base-rate baseline."""
    label = col("went_up")

    def accuracy(probability_col: str) -> Column:
        return avg(((col(probability_col) >= 0.5) == label).cast("int"))

    def brier_score(probability_col: str) -> Column:
        return avg((col(probability_col) - label.cast("int")) ** 2)

    return (
        predictions.where(label.isNotNull())
        .groupBy("trade_date", "training_minutes")
        .agg(
            count("*").alias("tested_minutes"),
            accuracy("p_up").alias("accuracy"),
            accuracy("base_rate").alias("baseline_accuracy"),
            brier_score("p_up").alias("brier_score"),
            brier_score("base_rate").alias("baseline_brier_score"),
        )
    )
