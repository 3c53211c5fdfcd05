"""Tests for indicators and bars defined by recurrences, checked against sequential reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tapeline.operators import indicators
from tapeline.operators.candles import minute_candles
from tapeline.operators.execution import reconstruct_taker_sweeps
from tapeline.operators.range_bars import build_range_bars
from tapeline.plans import candles as queries
from tests.builders import (
    Trade,
    at,
    make_edge_case_trades,
    create_df,
    group_by,
    sort_trades,
    read_trades,
)
from tests.comparison import assert_same_rows, assert_same_table


def closes_by_symbol(trades: list[Trade]) -> dict[str, dict]:
    return {
        symbol: {
            trade.timestamp.replace(second=0, microsecond=0): trade.price
            for trade in symbol_trades
        }
        for symbol, symbol_trades in group_by(
            sort_trades(trades), lambda trade: trade.symbol
        ).items()
    }


def exponential_average(values, span: int) -> np.ndarray:
    averages = [values[0]]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (span + 1) * (value - averages[-1]))
    return np.array(averages)


def reference_macd(trades: list[Trade], spans=(12, 26, 9)) -> list[tuple]:
    rows = []
    for symbol, closes in closes_by_symbol(trades).items():
        values = list(closes.values())
        fast_ema = exponential_average(values, spans[0])
        slow_ema = exponential_average(values, spans[1])
        macd_rows = zip(
            closes,
            values,
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            exponential_average(fast_ema - slow_ema, spans[2]),
        )
        rows += [(symbol, *row) for row in macd_rows]
    return rows


def reference_rsi(trades: list[Trade]) -> list[tuple]:
    rows = []
    for symbol, closes in closes_by_symbol(trades).items():
        changes = [
            0,
            *[current - previous for previous, current in pairwise(closes.values())],
        ]
        avg_gain = avg_loss = 0
        for i, ((minute, close), change) in enumerate(zip(closes.items(), changes)):
            prev_weight = 14 if i <= 14 else 13
            avg_gain = (prev_weight * avg_gain + max(change, 0)) / 14
            avg_loss = (prev_weight * avg_loss + max(-change, 0)) / 14
            rows.append(
                (
                    symbol,
                    minute,
                    close,
                    (
                        100 * avg_gain / (avg_gain + avg_loss)
                        if i >= 14 and avg_gain + avg_loss
                        else None
                    ),
                )
            )
    return rows


def reference_range_bars(trades: list[Trade], ratio: float = 1.005) -> list[tuple]:
    rows = []
    for key, daily_trades in group_by(
        sort_trades(trades), lambda trade: (trade.symbol, trade.timestamp.date())
    ).items():
        bar, bar_number = [], 1
        for trade in daily_trades:
            bar.append(trade)
            prices = [t.price for t in bar]
            is_complete = max(prices) >= min(prices) * ratio
            if is_complete or trade is daily_trades[-1]:
                candle = (
                    prices[0],
                    max(prices),
                    min(prices),
                    prices[-1],
                    sum(t.quantity for t in bar),
                    len(bar),
                )
                rows.append(
                    (
                        *key,
                        bar_number,
                        bar[0].timestamp,
                        trade.timestamp,
                        *candle,
                        is_complete,
                    )
                )
                bar, bar_number = [], bar_number + 1
    return rows


@pytest.fixture(scope="module")
def long_history() -> list[Trade]:
    """Return trades spanning several candle blocks: a random walk, a price that goes flat, and a constant price."""
    rng = random.Random(0)
    random_walk = 100 * np.exp(np.cumsum([rng.gauss(0, 0.003) for _ in range(3500)]))
    prices_by_symbol = {
        "WALK": random_walk.round(2).tolist(),
        "STALLS": [5.0, 8.0, 7.0] + [7.0] * 3000,
        "FLAT": [0.1] * 1100,
    }
    return [
        Trade(
            symbol,
            10_000 * len(symbol) + n + 10**6 * ord(symbol[0]),
            price,
            timestamp=at(180 * n),
        )
        for symbol, prices in prices_by_symbol.items()
        for n, price in enumerate(prices)
    ]


def test_named_queries_match_reference_on_sample_data(spark, archive):
    trades = read_trades(archive)
    assert_same_rows(
        queries.ema_macd(spark, archive), reference_macd(trades), abs_tolerance=1e-9
    )
    assert_same_rows(
        queries.relative_strength_index(spark, archive), reference_rsi(trades)
    )
    assert_same_rows(queries.range_bars(spark, archive), reference_range_bars(trades))


@pytest.mark.parametrize("spans", [(12, 26, 9), (2, 5000, 3), (5, 35, 5)])
def test_ema_does_not_reset_between_blocks(spark, long_history, spans):
    actual_df = indicators.compute_macd(
        minute_candles(create_df(spark, long_history)), *spans
    )
    assert_same_rows(
        actual_df, reference_macd(long_history, spans), abs_tolerance=1e-10
    )


def test_rsi_retains_state_through_long_flat_period(spark, long_history):
    actual_df = indicators.compute_rsi(minute_candles(create_df(spark, long_history)))
    assert_same_rows(actual_df, reference_rsi(long_history))


def test_rsi_is_constant_while_close_is_unchanged(spark):
    closes = [5.0, 8.0, *[7.0] * 17_280, 6.0]
    trades = [
        Trade("A", n, close, timestamp=at(60 * n)) for n, close in enumerate(closes)
    ]
    actual_df = indicators.compute_rsi(minute_candles(create_df(spark, trades))).select(
        "minute", "rsi"
    )
    expected = [*[None] * 14, *[75.0] * (len(closes) - 15), 0.0]
    assert_same_rows(actual_df, [(at(60 * n), rsi) for n, rsi in enumerate(expected)])


def test_bollinger_window_spans_block_boundaries(spark, long_history):
    expected = []
    for symbol, closes in closes_by_symbol(long_history).items():
        values = np.array(list(closes.values()))
        for i, minute in enumerate(closes):
            window = values[i - 19 : i + 1]
            bands = [
                window.mean() + num_std * window.std() if i >= 19 else None
                for num_std in (0, 2, -2)
            ]
            expected.append((symbol, minute, values[i], *bands))
    assert_same_rows(
        indicators.compute_bollinger_bands(
            minute_candles(create_df(spark, long_history))
        ),
        expected,
    )


@pytest.mark.parametrize("ratio", [1.0, 1.005, 1.02])
def test_range_bars_match_reference_on_edge_cases(spark, ratio):
    trades = make_edge_case_trades()
    assert_same_rows(
        build_range_bars(create_df(spark, trades), ratio),
        reference_range_bars(trades, ratio),
    )


def test_range_bars_when_boundaries_from_different_starts_never_converge(spark):
    # In a steady uptrend, every bar boundary depends on the first trade of the day.
    uptrend = [
        Trade("CLIMB", n, 100 * 1.0003**n, timestamp=at(n // 3)) for n in range(6000)
    ]
    downtrend = [
        Trade("CREEP", -n, 100 - n / 1000, timestamp=at(n)) for n in range(1, 2000)
    ]
    assert_same_rows(
        build_range_bars(create_df(spark, uptrend + downtrend)),
        reference_range_bars(uptrend + downtrend),
    )


def test_sweeps_are_independent_of_block_size(spark):
    trades_df = create_df(spark, make_edge_case_trades())
    assert_same_table(
        reconstruct_taker_sweeps(trades_df, block_bits=2),
        reconstruct_taker_sweeps(trades_df, block_bits=40).toArrow(),
    )
