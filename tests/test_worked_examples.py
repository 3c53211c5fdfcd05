"""Tests on small synthetic datasets with hand-computed results and rows on both sides of every boundary."""

import math
from datetime import date, timedelta

from tapeline.models.impact import fit_price_impact
from tapeline.operators import (
    candles,
    charts,
    execution,
    market,
    profiling,
    quality,
    tape,
)
from tapeline.schemas import SUBSCRIPTION
from tests.builders import MIDNIGHT_MILLIS, Message, RawTrade, Trade, at, create_df
from tests.comparison import assert_same_rows

EVE, DAY = date(2026, 5, 29), date(2026, 5, 30)
SELL = True


def trades(spark, *rows: tuple):
    """Build a trades DataFrame from (symbol, seconds after midnight, price[, quantity[, side]]). IDs start at 1."""
    return create_df(
        spark,
        [
            Trade(symbol, n, *rest, timestamp=at(seconds))
            for n, (symbol, seconds, *rest) in enumerate(rows, 1)
        ],
    )


def test_rollup_interval_end_is_exclusive(spark):
    trades_df = trades(
        spark,
        ("A", -0.001, 9.0),
        ("A", 0, 2.0),
        ("A", 0, 3.0),
        ("A", 299.999, 1.0, 4.0),
        ("A", 300, 5.0),
    )
    expected = [
        (5, "A", at(-300), 9, 9, 9, 9, 1, 1, 9),
        (5, "A", at(0), 2, 3, 1, 1, 6, 3, 9),
        (5, "A", at(300), 5, 5, 5, 5, 1, 1, 5),
        (1440, "A", at(-86_400), 9, 9, 9, 9, 1, 1, 9),
        (1440, "A", at(0), 2, 5, 1, 5, 7, 4, 14),
    ]
    assert_same_rows(candles.build_candle_rollups(trades_df, [5, 1440]), expected)


def test_daily_summary_rolls_over_at_midnight(spark):
    trades_df = trades(
        spark,
        ("A", -0.001, 4.0),
        ("A", 0, 1.0, 1.0, SELL),
        ("A", 0, 3.0),
        ("B", 9, 12.0),
    )
    expected = [
        ("A", EVE, 4, None, None, 1, 4, 1, 1),
        ("A", DAY, 3, 4, -0.25, 2, 4, 0.25, 0.75),
        ("B", DAY, 12, None, None, 1, 12, 0.75, 1),
    ]
    assert_same_rows(market.build_daily_summary(trades_df), expected)


def test_turnover_ranking_handles_exact_ties_and_lags_by_one_clock_hour(spark):
    trades_df = trades(
        spark,
        ("B", 0, 0.1),
        ("B", 3599.999, 0.2),
        ("A", 1, 0.3),
        ("B", 3600, 1.0),
        ("A", 7200, 1.0),
    )
    expected = [
        (at(0), "A", 0.3, 1, None, 0.5, 1 / 3),
        (at(0), "B", 0.3, 2, None, 0.5, 2 / 3),
        (at(3600), "B", 1, 1, 2, 1, 1),
        (at(7200), "A", 1, 1, None, 1, 1),
    ]
    assert_same_rows(market.rank_by_hourly_turnover(trades_df), expected)


def test_largest_trades_break_ties_by_id(spark):
    trades_df = trades(
        spark,
        ("A", 5, 2.0),
        ("A", 0, 1.0, 2.0),
        ("A", 9, 4.0, 1.0, SELL),
        ("A", -0.001, 1.0),
    )
    expected = [
        ("A", DAY, 1, 3, at(9), "sell", 4, 0.5),
        ("A", DAY, 2, 1, at(5), "buy", 2, 0.25),
        ("A", EVE, 1, 4, at(-0.001), "buy", 1, 1),
    ]
    assert_same_rows(market.largest_trades(trades_df, count=2), expected)


def test_balanced_order_flow_is_exactly_zero_and_running_total_crosses_midnight(spark):
    rows = [
        ("A", -1, 1.0, 3.0),
        ("A", -1, 1.0, 1.0, SELL),
        ("A", 0, 1.0, 0.1),
        ("A", 1, 1.0, 0.2),
    ]
    rows += [("A", 59.999, 1.0, 0.3, SELL), ("A", 60, 1.0, 4e-9)]
    expected = [
        ("A", at(-60), 3, 1, 2, 0.5, 2),
        ("A", at(0), 0.3, 0.3, 0, 0, 2),
        ("A", at(60), 0, 0, 0, None, 2),
    ]
    assert_same_rows(
        market.compute_order_flow(trades(spark, *rows)), expected, abs_tolerance=0
    )


def test_volatility_skips_gaps_and_assigns_returns_to_later_minute(spark):
    trades_df = trades(
        spark,
        ("A", -1, 1.0),
        ("A", 0, math.exp(0.3)),
        ("A", 119.999, math.exp(-0.1)),
        ("A", 180, 9.0),
    )
    returns_df = candles.compute_minute_returns(candles.minute_candles(trades_df))
    assert_same_rows(
        market.compute_realized_volatility(returns_df), [("A", at(0), 2, 0.5, 0.4)]
    )


def test_tape_is_ordered_by_timestamp_then_id(spark):
    numbered_df = tape.add_tape_positions(
        trades(spark, ("A", 1, 1.0), ("B", 0, 1.0), ("A", 0, 1.0, 1.0, SELL))
    )
    expected = [(2, 1, 1, "buy"), (3, 2, 1, "sell"), (1, 3, 2, "buy")]
    assert_same_rows(
        numbered_df.select("trade_id", "position", "symbol_position", "side"), expected
    )


def test_running_vwap_includes_current_trade_and_resets_at_midnight(spark):
    vwap_df = tape.compute_running_vwap(
        trades(spark, ("A", -0.001, 9.0), ("A", 0, 2.0), ("A", 0, 6.0, 3.0))
    )
    assert_same_rows(
        vwap_df.drop("symbol", "timestamp", "price"),
        [(1, 1, 9, 9), (2, 1, 2, 2), (3, 4, 20, 5)],
    )


def test_twap_weights_price_until_next_trade_or_end_of_hour(spark):
    trades_df = trades(
        spark, ("A", 600, 9.0), ("A", 600, 1.0, 2.0), ("A", 2850, 5.0), ("A", 3600, 7.0)
    )
    assert_same_rows(
        execution.compute_benchmark_prices(trades_df),
        [("A", at(0), 3, 5, 4, 2), ("A", at(3600), 1, 7, 7, 7)],
    )


def test_benchmarks_are_exact_for_constant_price(spark):
    trades_df = trades(
        spark,
        *[
            (f"S{count}", 7 * n, 0.1, 0.3 + n / 7)
            for count in range(1, 30)
            for n in range(count)
        ],
    )
    assert execution.compute_benchmark_prices(trades_df).select(
        "avg_price", "vwap", "twap"
    ).distinct().collect() == [(0.1,) * 3]


def test_sweep_ends_on_id_gap_side_change_or_new_timestamp(spark):
    fills = [
        (1, 5.0),
        (2, 5.0),
        (3, 6.0),
        (5, 6.0),
        (6, 6.0, 1.0, SELL),
        (7, 6.0, 1.0, SELL, at(0.001)),
    ]
    sweeps_df = execution.reconstruct_taker_sweeps(
        create_df(spark, [Trade("A", *fill) for fill in fills])
    )
    expected = [
        (1, 3, 3, 2, 5, 6, 3, 16),
        *[(n, n, 1, 1, 6, 6, 1, 6) for n in (5, 6, 7)],
    ]
    assert_same_rows(sweeps_df.drop("symbol", "timestamp", "side"), expected)


def test_markouts_include_horizon_and_exclude_same_timestamp(spark):
    rows = [
        ("A", -1, 100.0),
        ("A", -1, 50.0, 1.0, SELL),
        ("A", 4, 90.0),
        ("A", 4, 101.0),
        ("A", 4.001, 80.0),
    ]
    rows += [("A", 59, 40.0), ("A", 59.001, 20.0), ("B", 0, 7.0)]
    actual_df = execution.compute_markouts(trades(spark, *rows))
    expected_prices = [
        (1, 101, 40),
        (2, 101, 40),
        (3, 80, 20),
        (4, 80, 20),
        (5, None, 20),
        (6, 20, 20),
    ]
    assert_same_rows(
        actual_df.select("trade_id", "price_5s", "price_60s"),
        [*expected_prices, (7, None, None), (8, None, None)],
    )
    markouts_df = actual_df.filter("trade_id IN (1, 2, 5)").select(
        "markout_5s", "markout_60s"
    )
    assert_same_rows(markouts_df, [(100, -6000), (-10_200, 2000), (None, -7500)])


def test_cross_price_matches_base_trade_at_same_timestamp_or_up_to_one_minute_old(
    spark,
):
    rows = [
        ("A", -30.001, 8.0),
        ("A", -30, 8.0),
        ("X", -30, 2.0),
        ("X", -30, 4.0),
        ("A", 30, 2.0),
        ("A", 30.001, 2.0),
    ]
    actual_df = execution.compute_cross_prices(trades(spark, *rows), "X").select(
        "trade_id", "base_trade_id", "cross_price"
    )
    assert_same_rows(
        actual_df, [(1, None, None), (2, 4, 2), (5, 4, 0.5), (6, None, None)]
    )


def test_peak_rate_window_excludes_start_spans_midnight_and_picks_earliest_tie(spark):
    trades_df = trades(
        spark,
        ("A", -5, 1.0),
        ("A", -4.999, 2.0),
        ("A", 0, 4.0),
        ("A", 9, 8.0),
        ("A", 9, 8.0),
    )
    assert_same_rows(
        execution.compute_peak_trade_rates(trades_df),
        [("A", EVE, at(-4.999), 2, 3, 2), ("A", DAY, at(0), 2, 6, 3)],
    )


def test_effective_spread_requires_side_change_within_five_seconds(spark):
    rows = [
        ("A", -1, 99.0, 1.0, SELL),
        ("A", 4, 101.0),
        ("A", 5, 102.0),
        ("A", 6, 98.0, 1.0, SELL),
        ("A", 11.001, 1.0),
    ]
    assert_same_rows(
        execution.estimate_effective_spreads(trades(spark, *rows)),
        [("A", at(0), 2, 300)],
    )


def test_id_gaps_are_detected_in_id_order_per_symbol(spark):
    rows = [("A", 1, 9), ("A", 2, 8), ("A", 4, 7), ("B", 3, 0), ("A", 8, 6)]
    gaps_df = quality.find_id_gaps(
        create_df(
            spark,
            [Trade(symbol, n, timestamp=at(second)) for symbol, n, second in rows],
        )
    )
    assert_same_rows(
        gaps_df, [("A", 3, 3, 1, at(8), at(7)), ("A", 5, 7, 3, at(7), at(6))]
    )


def test_ingest_latency_reports_percentiles_and_one_second_clock_skew(spark):
    latencies_ms = [-1000, -999, *range(3, 21)]
    raw_trades = [
        RawTrade(n, "A", n, timestamp=MIDNIGHT_MILLIS + 600_000 - latency_ms)
        for n, latency_ms in enumerate(latencies_ms)
    ]
    raw_trades += [
        RawTrade(50, None, 1),
        RawTrade(51, "A", 1, timestamp=-1),
        RawTrade(52, "A", 1, collected_at="never"),
    ]
    assert_same_rows(
        quality.compute_ingest_latency(create_df(spark, raw_trades)),
        [("A", at(0), 20, -1000, 10, 19, 20, 20, 1)],
    )


def test_feed_health_includes_inactive_and_unsubscribed_feeds(spark):
    rows = [
        ("a", 0, '{"s":"A"}'),
        ("a", 10, '{"s":"B"}'),
        ("a", 3, None),
        ("stray", 5, '{"s":"A"}'),
    ]
    messages_df = create_df(
        spark,
        [
            Message(n, feed, at(second), payload)
            for n, (feed, second, payload) in enumerate(rows)
        ],
    )
    expected = [
        ("a", "A", 3, 2, 1, 1, at(0), at(10), 7_000_000),
        ("stray", None, 1, 1, 0, 0, at(5), at(5), None),
        ("silent", "S", 0, 0, 0, 0, None, None, None),
    ]
    assert_same_rows(
        quality.compute_feed_health(
            messages_df, create_df(spark, [("a", "A"), ("silent", "S")], SUBSCRIPTION)
        ),
        expected,
    )


def test_price_spike_exceeds_tolerance_from_lower_median_of_at_least_three_trades(
    spark,
):
    rows = [
        ("A", 0, 2.0),
        ("A", 1, 4.0),
        ("A", 2, 5.0),
        ("A", 59.999, 6.0),
        ("A", 60, 1.0),
        ("A", 61, 9.0),
    ]
    rows += [("B", 0, 1.0), ("B", 0, 1.0), ("B", 0, 2.0)]
    spikes_df = quality.detect_price_spikes(trades(spark, *rows), tolerance=0.25).drop(
        "symbol", "timestamp"
    )
    assert_same_rows(
        spikes_df, [(1, 2, 4, -0.5, 4), (4, 6, 4, 0.5, 4), (9, 2, 1, 1, 3)]
    )


def test_downtime_requires_gap_over_one_minute_across_all_feeds(spark):
    resumed_at = at(90) + timedelta(microseconds=1)
    arrivals = [("a", at(-90)), ("b", at(-30)), ("a", at(30)), ("b", resumed_at)]
    messages_df = create_df(
        spark,
        [
            Message(n, feed, received_at, None)
            for n, (feed, received_at) in enumerate(arrivals)
        ],
    )
    assert_same_rows(
        quality.detect_downtime(messages_df), [(at(30), resumed_at, 60_000_001)]
    )


def test_histogram_bins_are_left_closed_and_last_bin_includes_maximum(spark):
    trades_df = trades(
        spark,
        *[("A", 0, price) for price in (1.0, 2.99, 3.0, 8.0, 9.0)],
        ("B", 0, 5.0),
        ("B", 1, 5.0),
    )
    expected = [
        ("A", 0, 1, 3, 2),
        ("A", 1, 3, 5, 1),
        ("A", 3, 7, 9, 2),
        ("B", 0, 5, 5, 2),
    ]
    assert_same_rows(charts.build_price_histogram(trades_df, bins=4), expected)


def test_volume_profile_peak_is_lowest_bin_on_exact_tie(spark):
    trades_df = trades(
        spark,
        ("A", 0, 1.0, 0.3),
        ("A", 1, 3.0, 0.1),
        ("A", 2, 2.0, 0.2, SELL),
        ("A", -0.001, 7.0),
    )
    expected = [
        ("A", DAY, 0, 1, 0.3, 0, True),
        ("A", DAY, 1, 2, 0.1, 0.2, False),
        ("A", EVE, 0, 7, 1, 0, True),
    ]
    assert_same_rows(charts.build_volume_profile(trades_df, bins=2), expected)


def test_downsampling_keeps_first_last_and_earliest_min_max_per_pixel(spark):
    price_series = [
        (0, 5.0),
        (1, 9.0),
        (2, 9.0),
        (3, 1.0),
        (4, 1.0),
        (4.999, 6.0),
        (5, 6.0),
        (7, 6.0),
        (9.999, 6.0),
    ]
    downsampled_df = charts.downsample_price_line(
        trades(spark, *[("A", *point) for point in price_series]), pixels=2
    )
    assert_same_rows(
        downsampled_df.select("trade_id", "pixel"),
        [(1, 0), (2, 0), (4, 0), (6, 0), (7, 1), (9, 1)],
    )


def test_quartiles_are_not_interpolated_and_single_value_has_null_stddev(spark):
    trades_df = trades(
        spark, *[("A", 0, price) for price in (1.0, 2.0, 3.0, 10.0)], ("B", 0, 5.0)
    )
    expected = [
        ("A", "price", 4, 4, math.sqrt(50 / 3), 1, 1, 2, 3, 10),
        ("B", "price", 1, 5, None, 5, 5, 5, 5, 5),
    ]
    assert_same_rows(profiling.describe_symbols(trades_df, ["price"]), expected)


def test_price_impact_requires_min_minutes_and_nonzero_variance(spark):
    def make_trade_rows(
        symbol: str, basis_points: list[int], sell_flags: list[bool]
    ) -> list[tuple]:
        observations = enumerate(zip(basis_points, sell_flags))
        return [
            (symbol, 60 * minute, math.exp(log_price_bps / 10_000), 1.0, is_sell)
            for minute, (log_price_bps, is_sell) in observations
        ]

    mixed_sides = [False, False, SELL, False]
    rows = make_trade_rows("LINE", [0, 3, 2, 5], mixed_sides) + make_trade_rows(
        "FLAT", [0] * 4, mixed_sides
    )
    rows += make_trade_rows("BUYS", [0, 3, 2, 5], [False] * 4) + make_trade_rows(
        "SHORT", [0, 3, 2], mixed_sides
    )
    expected = [
        ("LINE", 3, 2, 1, 1),
        ("FLAT", 3, 0, 0, None),
        ("BUYS", 3, None, None, None),
    ]
    assert_same_rows(fit_price_impact(trades(spark, *rows), min_minutes=3), expected)
