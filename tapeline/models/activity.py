"""Forecast each symbol's next-minute trading activity, defined as ln(1 + number of trades)."""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log1p, zeroifnull

from tapeline.functions.times import (
    DAY,
    MINUTE,
    bucket_start,
    count_distinct_seconds,
    shift_time,
)
from tapeline.models.holdout import split_train_test_by_last_day
from tapeline.operators.spans import aggregate_trailing_window
from tapeline.scratch import materialize

log = logging.getLogger(__name__)

LOOKBACKS = (15 * MINUTE, DAY)
_MEASURES = ("activity", "steadiness")


@dataclass(frozen=True)
class ActivityEvaluation:
    """Forecasts and mean squared errors for the held-out day. The errors are None if there are no forecasts."""

    model_error: float | None
    baseline_error: float | None
    forecasts: DataFrame


def activity_history(trades: DataFrame) -> DataFrame:
    """Build the features (`recent`) and next-minute activity label (`actual`) per symbol and traded minute.

    One large order can produce many trades, so the number of seconds with trades is used as a second measure.
    The features are both measures and their trailing means over each lookback. The means cover only minutes in
    which any symbol traded, so that downtime is not mistaken for low activity.
    """
    minute_metrics = materialize(
        trades.groupBy("symbol", bucket_start("timestamp", MINUTE).alias("minute")).agg(
            log1p(count("*")).alias("activity"),
            log1p(count_distinct_seconds("timestamp")).alias("steadiness"),
        )
    )

    rolling = minute_metrics
    open_minutes = minute_metrics.select("minute").distinct()
    features = list(map(col, _MEASURES))
    for i, lookback in enumerate(LOOKBACKS):
        sum_cols, count_col = {
            f"{name}_{i}": col(name) for name in _MEASURES
        }, f"open_{i}"
        rolling = aggregate_trailing_window(
            rolling.withColumns(sum_cols),
            ["symbol"],
            "minute",
            lookback,
            sums=list(sum_cols),
        )
        open_minutes = aggregate_trailing_window(
            open_minutes.withColumn(count_col, lit(1)),
            [],
            "minute",
            lookback,
            sums=[count_col],
        )
        features += [col(sum_col) / col(count_col) for sum_col in sum_cols]

    labels = minute_metrics.select(
        "symbol",
        shift_time("minute", -MINUTE).alias("minute"),
        col("activity").alias("actual"),
    )
    return (
        rolling.join(open_minutes, "minute")
        .join(labels, ["symbol", "minute"], "left")
        .select(
            "symbol",
            "minute",
            array(*features).alias("recent"),
            zeroifnull("actual").alias("actual"),
        )
    )


def _fit(history: DataFrame) -> list[float]:
    """Fit a linear regression and return its intercept and weights. With no data it predicts 0, like the baseline."""
    if history.isEmpty():
        return [0.0]
    examples = history.select(array_to_vector("recent").alias("features"), "actual")
    model = LinearRegression(labelCol="actual", solver="normal", regParam=1e-3).fit(
        examples
    )
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _with_prediction(history: DataFrame, model_folder: str) -> DataFrame:
    intercept, *weights = (
        history.sparkSession.read.parquet(model_folder).first().coefficients
    )
    terms = (weight * col("recent")[i] for i, weight in enumerate(weights))
    return history.withColumn("predicted", sum(terms, lit(intercept)))


def forecast_activity(trades: DataFrame, model_folder: str) -> DataFrame:
    """Predict next-minute activity for each symbol and traded minute using a saved model."""
    return _with_prediction(activity_history(trades), model_folder).select(
        "symbol", "minute", "predicted"
    )


def learn_activity(trades: DataFrame, model_folder: str) -> ActivityEvaluation:
    """Train on all days but the last, save the model to a new `model_folder`, and evaluate it on the last day.

    The `baseline` forecast is the mean next-minute activity in the training set.
    """
    train_df, test_df = split_train_test_by_last_day(
        materialize(activity_history(trades)), "minute"
    )
    model = trades.sparkSession.range(1, numPartitions=1).select(
        lit(_fit(train_df)).alias("coefficients")
    )
    model.write.parquet(model_folder)

    baseline = train_df.agg(zeroifnull(avg("actual"))).first()[0]
    forecasts = _with_prediction(test_df, model_folder).select(
        "symbol", "minute", "actual", lit(baseline).alias("baseline"), "predicted"
    )
    errors = forecasts.agg(
        *[avg((col(name) - col("actual")) ** 2) for name in ("predicted", "baseline")]
    )
    model_error, baseline_error = errors.first()
    log.info(
        "held-out mean squared error: %s; of the baseline: %s",
        model_error,
        baseline_error,
    )
    return ActivityEvaluation(model_error, baseline_error, forecasts)
