"""Tests for the crossover backtest on synthetic prices, checked against a pure Python reference implementation."""

import random
from decimal import Decimal

from tapeline.models.backtest import backtest_crossovers
from tapeline.plans import learning
from tests.builders import Trade, at, create_df, group_by, sort_trades, read_trades
from tests.comparison import assert_same_rows


def reference_backtest_results(
    trades: list[Trade], window_pairs: list[tuple[int, int]], fee: float
) -> list[tuple]:
    rows = []
    for symbol, symbol_trades in group_by(
        sort_trades(trades), lambda trade: trade.symbol
    ).items():
        minute_buckets = list(
            group_by(
                symbol_trades,
                lambda trade: trade.timestamp.replace(second=0, microsecond=0),
            ).values()
        )
        closes = [Decimal(repr(bucket[-1].price)) for bucket in minute_buckets]
        for fast, slow in window_pairs:
            capital, is_long, round_trips = 1.0, False, 0
            for i, bucket in enumerate(minute_buckets):
                fast_sum, slow_sum = (
                    sum(closes[i - window : i]) for window in (fast, slow)
                )
                long_signal = i >= slow and slow * fast_sum > fast * slow_sum
                if long_signal != is_long:
                    capital *= (1 - fee) * (
                        1 / bucket[0].price if long_signal else bucket[0].price
                    )
                    is_long = long_signal
                    round_trips = round_trips + long_signal
            capital *= (1 - fee) * symbol_trades[-1].price if is_long else 1
            rows.append(
                (
                    symbol,
                    fast,
                    slow,
                    round_trips,
                    capital,
                    symbol_trades[-1].price / symbol_trades[0].price,
                )
            )
    return rows


def test_orders_fill_at_next_open_and_position_exits_at_last_close(spark):
    candles = [(4, 4), (4, 5), (8, 4), (2, 6), (10, 30)]
    trades = [
        Trade("A", 2 * minute + step, float(price), timestamp=at(60 * minute))
        for minute, prices in enumerate(candles)
        for step, price in enumerate(prices)
    ]
    backtest = backtest_crossovers(create_df(spark, trades), [1], [2], fee=0.5)
    expected_orders = [
        (at(120), "buy", 8),
        (at(180), "sell", 2),
        (at(240), "buy", 10),
        (at(240), "sell", 30),
    ]
    assert_same_rows(backtest.orders.select("minute", "side", "price"), expected_orders)
    assert_same_rows(backtest.results, [("A", 1, 2, 2, 0.75 / 16, 7.5)])


def test_handles_long_histories_exact_ties_and_extreme_prices(spark):
    rng = random.Random(0)
    price_series = {
        "TICKS": rng.choices([0.1, 0.2, 0.3], k=2500),
        "FLAT": [0.1] * 99,
        "ABSURD": [1e150, 2e150] * 20,
    }
    prices = [
        (symbol, minute, price)
        for symbol, series in price_series.items()
        for minute, price in enumerate(series)
    ]
    trades = [
        Trade(symbol, n, price, timestamp=at(120 * minute))
        for n, (symbol, minute, price) in enumerate(prices)
    ]
    actual_df = backtest_crossovers(
        create_df(spark, trades), [2, 3], [6], fee=0.01
    ).results
    assert_same_rows(
        actual_df,
        reference_backtest_results(trades, [(2, 6), (3, 6)], 0.01),
        abs_tolerance=0,
    )


def test_named_query_on_sample_data(spark, archive):
    window_pairs = [(fast, slow) for fast in (5, 10, 20) for slow in (30, 60, 120)]
    expected = reference_backtest_results(read_trades(archive), window_pairs, 0.001)
    assert_same_rows(learning.backtest_average_crossovers(spark, archive), expected)
