"""Tests for candle intervals, gap filling and result ordering, using synthetic trades."""

from datetime import timedelta

import pytest

from tapeline.operators.candles import (
    candles,
    fill_gaps,
    minute_candles,
    compute_rolling_ticker,
)
from tapeline.operators.tape import compute_max_drawdown, turnover_bars
from tapeline.plans import candles as queries
from tests.builders import (
    MIDNIGHT,
    Trade,
    at,
    make_edge_case_trades,
    create_df,
    group_by,
    sort_trades,
)
from tests.comparison import assert_same_rows

SECONDS_PER_DAY = 86_400


@pytest.mark.parametrize(
    "width", [timedelta(milliseconds=1), timedelta(seconds=10), timedelta(days=1)]
)
def test_candles_support_arbitrary_intervals(spark, width):
    trades = make_edge_case_trades()
    buckets = group_by(
        sort_trades(trades),
        lambda t: (t.symbol, t.timestamp - (t.timestamp - MIDNIGHT) % width),
    )
    expected = []
    for key, bucket in buckets.items():
        prices = [trade.price for trade in bucket]
        expected.append(
            (
                *key,
                prices[0],
                max(prices),
                min(prices),
                prices[-1],
                sum(t.quantity for t in bucket),
                len(bucket),
            )
        )
    assert_same_rows(candles(create_df(spark, trades), width), expected)


def test_minute_candles_are_sorted_by_symbol_and_minute(spark, archive):
    keys = [row[:2] for row in queries.minute_candles(spark, archive).collect()]
    assert keys == sorted(keys)


@pytest.mark.parametrize("days", [9, 2_900_000])
def test_gaps_are_forward_filled_only_for_minutes_with_market_activity(spark, days):
    trades = [
        Trade("EARLY", 1, 5.0, timestamp=at(0)),
        Trade("LATE", 2, 7.0, timestamp=at(120)),
        Trade("LATE", 3, 8.0, timestamp=at(days * SECONDS_PER_DAY)),
    ]
    filled_df = fill_gaps(minute_candles(create_df(spark, trades))).select(
        "symbol", "minute", "open", "trades", "filled"
    )
    expected = [
        ("EARLY", at(0), 5.0, 1, False),
        ("EARLY", at(120), 5.0, 0, True),
        ("EARLY", at(days * SECONDS_PER_DAY), 5.0, 0, True),
        ("LATE", at(120), 7.0, 1, False),
        ("LATE", at(days * SECONDS_PER_DAY), 8.0, 1, False),
    ]
    assert_same_rows(filled_df, expected)


def test_trade_expires_from_rolling_ticker_after_1440_minutes(spark):
    trades = [
        Trade("A", n, n + 1.0, timestamp=at(second))
        for n, second in enumerate([59, SECONDS_PER_DAY - 1, SECONDS_PER_DAY])
    ]
    ticker_df = compute_rolling_ticker(create_df(spark, trades)).select(
        "minute", "open", "trades"
    )
    assert_same_rows(
        ticker_df,
        [
            (at(0), 1.0, 1),
            (at(SECONDS_PER_DAY - 60), 1.0, 2),
            (at(SECONDS_PER_DAY), 2.0, 2),
        ],
    )


def test_turnover_bars_close_exactly_at_threshold(spark):
    # Summing 0.1 ten times in double precision gives slightly less than 1.
    prices = [0.1] * 10 + [2.5, 0.1]
    bars_df = turnover_bars(
        create_df(spark, [Trade("A", n, price) for n, price in enumerate(prices)]),
        dollars=1,
    )
    assert_same_rows(bars_df.select("bar_no", "trades"), [(0, 10), (1, 1), (3, 1)])


def test_drawdown_uses_first_peak_and_first_trough(spark):
    price_series = {
        "TWICE": [4, 8, 8, 4, 8, 4],
        "NEVER_BACK": [8, 6, 7],
        "NEVER_DOWN": [1, 1, 2],
    }
    trades = [
        Trade(symbol, 10 * symbol_index + step, float(price), timestamp=at(step))
        for symbol_index, (symbol, series) in enumerate(price_series.items())
        for step, price in enumerate(series)
    ]
    expected = [
        ("TWICE", 0.5, at(1), 8.0, at(3), 4.0, at(4)),
        ("NEVER_BACK", 0.25, at(0), 8.0, at(1), 6.0, None),
        ("NEVER_DOWN", 0.0, at(0), 1.0, at(0), 1.0, None),
    ]
    assert_same_rows(compute_max_drawdown(create_df(spark, trades)), expected)
