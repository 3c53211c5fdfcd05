"""Tests for column functions. The malformed numbers and timestamps are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import expr

from tapeline.functions import exact, parsing, times
from tapeline.functions.trades import dollar_label
from tapeline.operators.reports import compute_symbol_totals
from tests.builders import Trade, at, create_df


def apply(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, list(enumerate(values)), f"place long, value {data_type}")
    return (
        df.orderBy("place").select(column_fn("value")).toArrow().column(0).to_pylist()
    )


def test_parse_decimal(spark):
    valid = ["1", "-0.5", "+2.", ".25", "1e3", "1.5E-2", "0." + "3" * 400, "1e-999"]
    invalid = ["", " 1", "1 ", "1\n", ".", "e5", "1e", "3.5d", "0x10", "1,5", "１２"]
    invalid += ["NaN", "inf", "1e999", "9" * 400]
    actual = apply(spark, parsing.parse_decimal, [*valid, *invalid, None])
    assert actual == [*map(float, valid), *[None] * len(invalid), None]


def test_parse_receipt_time(spark):
    invalid = [
        *(
            "2025-02-29T10:00:00Z",
            "2025-03-05T24:00:00Z",
            "2025-03-05T23:59:60Z",
            "2025-13-01T00:00:00Z",
        ),
        *(
            "2025-03-05T07:15:42",
            "2025-03-05 07:15:42Z",
            "2025-03-05T07:15:42+00:00",
            "2025-03-05T07:15:42.0Z",
        ),
        *("2025-3-5T07:15:42Z", "2025-03-05T07:15:42Z\n", ""),
    ]
    actual = apply(
        spark, parsing.parse_receipt_time, ["2024-02-29T10:00:01Z", *invalid]
    )
    assert actual == [
        datetime(2024, 2, 29, 10, 0, 1, tzinfo=UTC),
        *[None] * len(invalid),
    ]


def test_parse_epoch_millis(spark):
    max_millis = parsing.MAX_EPOCH_MILLIS
    actual = apply(
        spark,
        parsing.parse_epoch_millis,
        [0, max_millis, -1, max_millis + 1, 2**63 - 1],
        "long",
    )
    assert actual[:2] == [
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 31, 23, 59, 59, 999_000, UTC),
    ]
    assert actual[2:] == [None] * 3


def test_bucket_start_is_inclusive_and_floors_pre_epoch_timestamps(spark):
    timestamps = [at(59.999), at(60), datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)]
    bucket_starts = apply(
        spark,
        lambda column: times.bucket_start(column, times.MINUTE),
        timestamps,
        "timestamp",
    )
    assert bucket_starts == [at(0), at(60), datetime(1969, 12, 31, 23, 59, tzinfo=UTC)]
    assert apply(spark, times.utc_date, timestamps[2:], "timestamp") == [
        date(1969, 12, 31)
    ]
    with pytest.raises(ValueError, match="positive width"):
        times.bucket_start("time", timedelta(0))


def test_split_uses_shortest_decimal_representation(spark):
    rng = random.Random(0)
    amounts = [
        round(rng.random() * 10 ** rng.randint(-7, 15), rng.randint(0, 10))
        for _ in range(3000)
    ]
    amounts += [5e-9, 4.9e-9, 0.1 + 0.2, 123456789.1, 9999999.99999999, 1e10, -2.5e200]
    df = create_df(
        spark, [(amount,) for amount in amounts], "amount double"
    ).selectExpr("amount", *exact.split("amount"))
    for amount, digits, exponent in df.collect():
        assert Decimal(digits).scaleb(exponent + 8) == Decimal(repr(amount)).scaleb(
            8
        ).to_integral_value(ROUND_HALF_UP)


def test_rounds_half_up_without_intermediate_rounding(spark):
    rounded = apply(
        spark,
        lambda amount: expr(exact.round_amount(amount, 2)),
        [1.005, 2.675, 1.00499999],
        "double",
    )
    assert rounded == [1.01, 2.68, 1.0]

    def compute_rounded_mean(digits: str):
        return expr(
            exact.round_total(
                exact.mean(exact.row_total([(digits, -8)]), str(10**12)), 4
            )
        )

    # With a count of 10**12, the first mean is 1e-20 below the rounding midpoint of 0.00005.
    totals = [Decimal(5000 * 10**12 - 1), Decimal(5000 * 10**12)]
    assert apply(spark, compute_rounded_mean, totals, "decimal(38,0)") == [0, 0.0001]


def test_exact_sums_avoid_floating_point_rounding_error(spark):
    trades_df = create_df(spark, [Trade("A", n, 0.7, 0.01) for n in range(1005)])
    assert (
        round(sum(trade.price * trade.quantity for trade in trades_df.collect()), 2)
        == 7.03
    )
    totals_df = compute_symbol_totals(trades_df).selectExpr(
        exact.round_total("notional_total", 2), exact.round_total("quantity_total", 1)
    )
    assert totals_df.first() == (7.04, 10.1)


def test_dollar_labels_round_half_to_even(spark):
    labels = apply(spark, dollar_label, [1234.5, 1235.5, 0.49, 1e9], "double")
    assert labels == ["$1,234", "$1,236", "$0", "$1,000,000,000"]
