"""Evaluate models on held-out data, against NumPy references, and on synthetic markets with injected patterns."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tapeline.models import (
    activity,
    direction,
    factor,
    regimes,
    surveillance,
    trade_side,
)
from tapeline.plans import common_sql, learning
from tapeline.sources.archive import stored_trades, get_table_path
from tests.builders import Trade, at, create_df, group_by, read_trades
from tests.comparison import assert_same_rows, assert_same_table, run_duckdb

RETURNS_SCHEMA = "minute timestamp, symbol string, log_return double"


@pytest.fixture(scope="module")
def tape(archive) -> pd.DataFrame:
    trades = pd.read_parquet(get_table_path(archive, "stored_trades")).sort_values(
        ["timestamp", "trade_id"]
    )
    holdout_start = trades.timestamp.max().floor("D")
    return trades.assign(
        minute=trades.timestamp.dt.floor("min"),
        held_out=trades.timestamp >= holdout_start,
    )


def test_side_model_outperforms_tick_rule_and_scores_unlabelled_trades(
    spark, archive, tape, tmp_path
):
    trades = stored_trades(spark, archive)
    model_dir = str(tmp_path / "model")
    evaluation = trade_side.learn_sides(trades, model_dir)

    tick = (
        tape.groupby("symbol")
        .price.diff()
        .replace(0, np.nan)
        .groupby(tape.symbol)
        .ffill()
    )
    assert evaluation.tick_rule_accuracy == pytest.approx(
        ((tick < 0) == tape.is_buyer_maker)[tape.held_out].mean()
    )
    predictions = evaluation.predictions.toPandas()
    assert sorted(predictions.trade_id) == sorted(tape.trade_id[tape.held_out])
    assert evaluation.accuracy == pytest.approx(
        (predictions.side == predictions.predicted_side).mean()
    )
    assert evaluation.accuracy > evaluation.tick_rule_accuracy
    assert predictions.p_buy.between(0, 1).all()

    rescored = (
        trade_side.predict_sides(trades.drop("is_buyer_maker"), model_dir)
        .select("trade_id", "p_buy")
        .toPandas()
    )
    assert len(predictions.merge(rescored)) == len(predictions)


def test_side_model_does_not_train_on_holdout_labels(spark, tmp_path):
    # A single day leaves no training data, so the model cannot learn that the labels contradict the tick rule.
    trades = [
        Trade("A", n, 1.0 + n % 2, is_buyer_maker=n % 2 == 1, timestamp=at(n))
        for n in range(1, 400)
    ]
    assert (
        trade_side.learn_sides(
            create_df(spark, trades), str(tmp_path / "model")
        ).accuracy
        == 0
    )


def test_activity_forecast_outperforms_mean_baseline_without_lookahead(
    spark, archive, tape, tmp_path
):
    trades = stored_trades(spark, archive)
    model_dir = str(tmp_path / "model")
    evaluation = activity.learn_activity(trades, model_dir)
    forecasts = (
        evaluation.forecasts.toArrow()
        .to_pandas()
        .set_index(["symbol", "minute"])
        .sort_index()
    )

    minutes = tape.groupby(["symbol", "minute"]).held_out.agg(["size", "max"])
    next_counts = [
        minutes["size"].get((symbol, minute + pd.Timedelta("1min")), 0)
        for symbol, minute in minutes.index
    ]
    actual = pd.Series(np.log1p(next_counts), minutes.index)
    assert list(forecasts.index) == list(actual[minutes["max"]].index)
    np.testing.assert_allclose(forecasts.actual, actual[minutes["max"]])
    np.testing.assert_allclose(forecasts.baseline, actual[~minutes["max"]].mean())
    assert evaluation.model_error == pytest.approx(
        ((forecasts.predicted - forecasts.actual) ** 2).mean()
    )
    assert evaluation.model_error < 0.7 * evaluation.baseline_error

    cutoff = tape.minute[tape.held_out].median().floor("min").to_pydatetime()
    early_forecasts = (
        activity.forecast_activity(trades.where(col("timestamp") < cutoff), model_dir)
        .toArrow()
        .to_pandas()
    )
    joined = forecasts.join(
        early_forecasts.set_index(["symbol", "minute"]), how="inner", rsuffix="_early"
    )
    assert 0 < len(joined) < len(forecasts)
    np.testing.assert_allclose(joined.predicted_early, joined.predicted)


def test_activity_forecast_falls_back_to_baseline_without_history(spark, tmp_path):
    trades = create_df(spark, [Trade("A", n, timestamp=at(30 * n)) for n in range(4)])
    forecasts = activity.learn_activity(trades, str(tmp_path / "model")).forecasts
    assert_same_rows(forecasts.select("baseline", "predicted"), [(0, 0)] * 2)


def test_regime_clusters_are_compact_ordered_and_reproducible_from_saved_model(
    spark, archive, tmp_path
):
    trades = stored_trades(spark, archive)
    model_dir = str(tmp_path / "model")
    labelled = regimes.learn_regimes(trades, model_dir).toArrow()
    features_sql = f"""
        SELECT symbol, {common_sql.MINUTE} AS minute, ln(count(*)) AS log_trades,
               ln(sum(price * quantity)) AS log_turnover,
               ln(1 + 10000 * (max(price) - min(price)) / min(price)) AS log_range,
               sum(if(is_buyer_maker, 0, quantity)) / sum(quantity) AS buy_share
        FROM stored_trades GROUP BY ALL"""
    assert_same_table(
        labelled.drop_columns("regime"), run_duckdb(archive, features_sql)
    )
    assert_same_table(regimes.label_regimes(trades, model_dir), labelled)

    minutes = labelled.to_pandas()
    scaled_features = minutes[list(regimes.FEATURES)].apply(
        lambda column: (column - column.mean()) / column.std()
    )
    centroids = scaled_features.groupby(minutes.regime).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.log_turnover.is_monotonic_increasing
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == minutes.regime).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(minutes)), minutes.regime].sum()
        <= 0.4 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_identical_minutes_are_assigned_to_one_regime(spark, tmp_path):
    trades = create_df(spark, [Trade("A", n, timestamp=at(60 * n)) for n in range(3)])
    assert [
        row.regime
        for row in regimes.learn_regimes(trades, str(tmp_path / "model")).collect()
    ] == [0, 0, 0]


def reference_first_principal_component(returns: pd.DataFrame) -> list[tuple]:
    pivoted = returns.pivot(index="minute", columns="symbol", values="log_return")
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(pivoted.fillna(0).T))
    loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    variance_ratio = eigenvalues[-1] / eigenvalues.sum()
    return [
        (symbol, count, loading, variance_ratio)
        for (symbol, count), loading in zip(pivoted.count().items(), loadings)
    ]


def test_factor_matches_first_principal_component(spark, archive):
    returns = run_duckdb(archive, f"FROM {common_sql.RETURNS}")
    expected = reference_first_principal_component(returns.to_pandas())
    assert_same_rows(learning.market_factor_loadings(spark, archive), expected)
    iterative_loadings = factor.factor_loadings(
        spark.createDataFrame(returns), directions=30, symbols_per_block=40
    )
    assert_same_rows(iterative_loadings, expected, abs_tolerance=1e-4)


def test_factor_loadings_are_null_for_zero_variance_returns(spark):
    returns = create_df(
        spark,
        [(at(60 * n), "A", 0.1) for n in range(3)] + [(at(0), "B", 0.0)],
        RETURNS_SCHEMA,
    )
    assert_same_rows(
        factor.factor_loadings(returns), [("A", 3, None, None), ("B", 1, None, None)]
    )


def make_flow_driven_trades(days: int, reversed_day: int | None = None) -> list[Trade]:
    """Generate one trade per symbol and minute whose side predicts the next price move with 80% probability."""
    rng, trades = random.Random(0), []
    for symbol in "ABC":
        price = 100.0
        for day in range(days):
            for minute in range(200):
                is_buy = rng.random() < 0.5
                trades.append(
                    Trade(
                        symbol,
                        len(trades),
                        price,
                        1.0,
                        not is_buy,
                        at(86_400 * day + 60 * minute),
                    )
                )
                is_uptick = (is_buy == (rng.random() < 0.8)) != (day == reversed_day)
                price = round(price + (0.1 if is_uptick else -0.1), 2)
    return trades


def test_direction_model_trains_only_on_earlier_days(spark):
    predictions = direction.walk_forward(
        create_df(spark, make_flow_driven_trades(days=4, reversed_day=3))
    )
    daily_metrics = (
        direction.evaluate_predictions(predictions).orderBy("trade_date").collect()
    )
    assert [(day.training_minutes, day.tested_minutes) for day in daily_metrics] == [
        (597, 597),
        (1194, 597),
        (1791, 597),
    ]
    for day in daily_metrics[:2]:
        assert day.accuracy > 0.75 > 0.6 > day.baseline_accuracy
        assert day.brier_score < 0.19 < day.baseline_brier_score
    # The pattern reverses on the last day, so higher accuracy there would indicate data leakage.
    assert daily_metrics[2].accuracy < 0.25


def test_direction_probabilities_are_calibrated_on_sample_data(spark, archive):
    for day in learning.price_direction_scorecard(spark, archive).collect():
        assert day.brier_score < day.baseline_brier_score + 0.01


def test_injected_manipulation_ranks_first(spark):
    rng, trades = random.Random(0), []

    def add_trade(
        symbol: str, minute: int, price: float, quantity: float, is_sell: bool
    ) -> None:
        trades.append(
            Trade(
                symbol,
                len(trades),
                price,
                quantity,
                is_sell,
                at(60 * minute + rng.uniform(0, 59)),
            )
        )

    for minute in range(200):
        # The market-wide jump on heavy buying at minute 150 must not be flagged as a pump.
        market_price = 100 * (1.05 if minute >= 150 else 1)
        for symbol in ("PUMPED", "WASHED", "SPIKED", "A", "B", "C"):
            is_pumped = symbol == "PUMPED" and 60 <= minute < 63
            is_buy_surge = is_pumped or minute == 150
            for _ in range(30 if is_buy_surge else 5):
                price = market_price * (
                    1 + rng.gauss(0, 0.0005) + is_pumped * 0.01 * (minute - 59)
                )
                add_trade(
                    symbol,
                    minute,
                    price,
                    round(rng.uniform(1, 2), 4),
                    not is_buy_surge and rng.random() < 0.5,
                )
    for leg_index in range(40):
        add_trade("WASHED", 100 + leg_index // 20, 100.0, 7.77, leg_index % 2 == 0)
    trades.append(Trade("SPIKED", -1, 150.0, 0.001, False, at(60 * 30 + 59.9)))

    episodes = surveillance.detect_anomalous_episodes(create_df(spark, trades))
    expected = [
        (1, "PUMPED", "pump", at(3600), at(3780)),
        (2, "WASHED", "wash", at(6000), at(6120)),
    ]
    assert_same_rows(
        episodes.select("episode_rank", "symbol", "kind", "start_time", "end_time"),
        expected,
    )


def test_episodes_are_rare_and_ranked_on_sample_data(spark, archive, tape):
    episodes = learning.detect_unusual_trading(spark, archive).toPandas()
    assert list(episodes.episode_rank) == list(range(1, len(episodes) + 1))
    assert episodes.score.is_monotonic_decreasing
    assert 0 < len(episodes) < 0.01 * tape.groupby(["symbol", "minute"]).ngroups


def test_injected_manipulation_outranks_noise_in_sample_data(spark, archive):
    rng = random.Random(0)
    trades = read_trades(archive)
    symbol_groups = sorted(
        group_by(trades, lambda trade: trade.symbol).values(), key=len
    )
    # Inject a 5% pump and 90 round trips of nearly equal size into a low-activity, a medium-activity and the most active symbol.
    target_groups = [symbol_groups[40], symbol_groups[-30], symbol_groups[-1]]
    for symbol_trades in target_groups:
        pump_base = symbol_trades[0]
        wash_base = symbol_trades[-1]
        for step in range(180):
            offset = timedelta(seconds=step)
            pump_trade = Trade(
                pump_base.symbol,
                -len(trades),
                pump_base.price * (1 + step / 3600),
                500 / pump_base.price,
            )
            wash_trade = Trade(
                wash_base.symbol,
                -len(trades) - 1,
                wash_base.price,
                rng.uniform(1, 1.005),
                step % 2 == 0,
            )
            trades.append(pump_trade._replace(timestamp=pump_base.timestamp + offset))
            trades.append(wash_trade._replace(timestamp=wash_base.timestamp + offset))

    top_episodes = (
        surveillance.detect_anomalous_episodes(create_df(spark, trades))
        .where("episode_rank <= 6")
        .select("symbol", "kind")
    )
    assert_same_rows(
        top_episodes,
        [
            (symbol_trades[0].symbol, kind)
            for symbol_trades in target_groups
            for kind in ("pump", "wash")
        ],
    )
