"""Tests for report precision on synthetic trades of extreme magnitude, checked against Python's Decimal."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tapeline.models.impact import fit_price_impact
from tapeline.operators import charts, market, reports, sql_reports, tape
from tests.builders import SMALL_LOG_TRADES, Trade, at, create_df, group_by
from tests.comparison import assert_same_rows


@pytest.fixture(autouse=True)
def unlimited_decimals():
    with localcontext(prec=1000, rounding=ROUND_HALF_UP):
        yield


def to_decimal(amount: float) -> Decimal:
    return round(Decimal(repr(amount)), 8)


def reference_turnover(symbol: str, trades: list[Trade]) -> tuple:
    prices = [to_decimal(trade.price) for trade in trades]
    quantities = [to_decimal(trade.quantity) for trade in trades]
    notional = sum(price * quantity for price, quantity in zip(prices, quantities))
    metrics = [
        (sum(prices) / len(trades), 4),
        (min(prices), 4),
        (max(prices), 4),
        (sum(quantities), 6),
        (notional, 2),
    ]
    return (
        symbol,
        len(trades),
        *(float(round(value, scale)) for value, scale in metrics),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_turnover_rounds_to_nearest_double_for_any_magnitude_and_partitioning(
    spark, partitions
):
    rng = random.Random(0)

    def generate_amount(exponent: int) -> float:
        return float(
            f"{rng.uniform(1, 10):.{rng.randint(1, 7)}f}e{rng.choice([exponent, exponent - 1, -3])}"
        )

    exponents = (-7, 0, 7, 10, 11, 14, 40, 150)
    trades = [
        Trade(f"1e{exponent}", n, generate_amount(exponent), generate_amount(exponent))
        for n, exponent in enumerate(exponents * 60)
    ]
    trades += [
        Trade("EDGE", -1, 3.0, 1e20),
        Trade("EDGE", -2, 1e11, 1e11),
        Trade("INFINITE", -3, 1.7e308, 1e300),
    ]
    expected = {
        reference_turnover(*group)
        for group in group_by(trades, lambda trade: trade.symbol).items()
    }
    trades_df = create_df(spark, trades).repartition(partitions)
    assert set(reports.turnover(trades_df).collect()) == expected
    assert (
        set(sql_reports.run_sql(trades_df, sql_reports.TURNOVER).collect()) == expected
    )


# Large quantities with different exponents cancel out; summing them as doubles would lose the small trades.
HUGE_TRADES = [
    Trade("A", 1, 1.0, 1e20, False, at(0)),
    Trade("A", 2, 1.0, 0.25, False, at(1)),
    Trade("A", 3, 2.0, 5e19, True, at(60)),
    Trade("A", 4, 2.0, 5e19, True, at(61)),
    Trade("A", 5, 2.0, 0.5, True, at(120)),
    Trade("B", 6, 1e11, 1e11, False, at(0)),
    Trade("C", 7, 1e11, 1e11, False, at(0)),
    Trade("C", 8, 0.01, 0.01, False, at(1)),
]


def test_order_flow_preserves_precision_with_mixed_magnitudes(spark):
    flow_df = market.compute_order_flow(create_df(spark, HUGE_TRADES[:5])).select(
        "minute", "delta", "imbalance", "cumulative_delta"
    )
    assert_same_rows(
        flow_df,
        [(at(0), 1e20, 1, 1e20), (at(60), -1e20, -1, 0.25), (at(120), -0.5, -1, -0.25)],
    )


def test_rankings_use_full_precision(spark):
    ranked_df = market.rank_by_hourly_turnover(create_df(spark, HUGE_TRADES)).select(
        "symbol", "turnover", "turnover_rank"
    )
    assert_same_rows(ranked_df, [("C", 1e22, 1), ("B", 1e22, 2), ("A", 3e20, 3)])
    profile_df = charts.build_volume_profile(create_df(spark, HUGE_TRADES[:5])).select(
        "bin", "buy_qty", "sell_qty", "is_peak"
    )
    assert_same_rows(profile_df, [(0, 1e20, 0, False), (29, 0, 1e20, True)])


def test_bar_number_is_null_only_on_long_overflow(spark):
    overflow_trades = [Trade("D", 10, 1e150, 1e150), Trade("D", 11), Trade("D", 12)]
    bars_df = tape.turnover_bars(
        create_df(spark, HUGE_TRADES + overflow_trades)
    ).select("symbol", "bar_no", "trades")
    expected_a = [
        ("A", 0, 1),
        ("A", 10**15, 2),
        ("A", 2 * 10**15, 1),
        ("A", 3 * 10**15, 1),
    ]
    assert_same_rows(
        bars_df,
        [
            *expected_a,
            ("B", 0, 1),
            ("C", 0, 1),
            ("C", 10**17, 1),
            ("D", 0, 1),
            ("D", None, 2),
        ],
    )


def test_price_impact_handles_extreme_values(spark):
    assert_same_rows(
        fit_price_impact(create_df(spark, HUGE_TRADES), min_minutes=2),
        [("A", 2, None, None, None)],
    )


def test_short_turnover_and_candle_reports(spark):
    trades_df = create_df(
        spark,
        [
            *SMALL_LOG_TRADES,
            Trade("BNBUSDT", 90, 7.0, -1.0),
            Trade("DUST", 91, 1.0, 2e-8),
        ],
    )
    expected_turnover = [
        ("ETHUSDT", 1, 21, 840),
        ("BTCUSDT", 5, 101.4, 611),
        ("BNBUSDT", 2, 6.5, 11),
        ("DUST", 1, 1, 0),
    ]
    assert (
        sql_reports.run_sql(trades_df, sql_reports.SHORT_TURNOVER).collect()
        == expected_turnover
    )
    candles_df = sql_reports.run_sql(
        trades_df, sql_reports.SHORT_CANDLES, {"symbol": "DUST"}
    )
    assert_same_rows(candles_df, [(at(0), 1, 1, 1, 1, 2e-8)])
