"""Tests for cleaning and profiling rules, using synthetic records with deliberate data quality issues."""

import pytest

from tapeline.operators import cleaning, profiling, quality
from tapeline.schemas import SUBSCRIPTION
from tests.builders import (
    MIDNIGHT_MILLIS,
    SMALL_LOG,
    SMALL_LOG_TRADES,
    RawTrade,
    Trade,
    at,
    create_df,
)
from tests.comparison import assert_same_rows

INVALID_RECORDS = [
    RawTrade(20, "A", None),
    RawTrade(21, "B", None),
    RawTrade(22, "A", 30, price="abc", timestamp=-1),
    RawTrade(23, "A", 30, price="also unreadable, but a copy"),
    RawTrade(24, None, 31, quantity="NaN"),
    RawTrade(25, "", 32),
]


def test_deduplication_keeps_first_record_even_if_invalid(spark):
    assert_same_rows(
        cleaning.clean_trades(create_df(spark, SMALL_LOG[::-1])), SMALL_LOG_TRADES
    )


def test_composite_key_keeps_trades_with_same_id_across_symbols(spark):
    colliding_trade = Trade("ETHUSDT", 1, 20.0, 10.0, True, at(1))
    raw_df = create_df(spark, SMALL_LOG)
    assert_same_rows(
        cleaning.clean_trades(raw_df, cleaning.SYMBOL_AND_ID_KEYS),
        [*SMALL_LOG_TRADES, colliding_trade],
    )
    assert_same_rows(
        quality.find_id_collisions(raw_df), [("ETHUSDT", "BTCUSDT", 1, 1, 1)]
    )


def test_dropped_trades_with_valid_duplicate_are_recoverable(spark):
    actual_df = cleaning.find_recoverable_trades(
        create_df(spark, SMALL_LOG + INVALID_RECORDS)
    ).select("arrival_seq", "price", "cause")
    assert_same_rows(
        actual_df, [(7, 20.0, "id_collision"), (10, 22.0, "bad_first_copy")]
    )


def test_unlisted_symbols_are_matched_to_subscriptions(spark):
    symbols = ["BTCUSDT", "btcusdt", "btcusdt", " ＢTCUSDT ", "NEWUSDT", "", None]
    raw_df = create_df(
        spark, [RawTrade(seq, symbol, seq) for seq, symbol in enumerate(symbols)]
    )
    subscriptions_df = create_df(
        spark, [("btcusdt", "BTCUSDT"), ("spare", "BTCUSDT")], SUBSCRIPTION
    )
    expected = [
        ("btcusdt", 2, "BTCUSDT"),
        (" ＢTCUSDT ", 1, "BTCUSDT"),
        ("NEWUSDT", 1, None),
        ("", 1, None),
    ]
    assert_same_rows(quality.find_unlisted_symbols(raw_df, subscriptions_df), expected)


def test_audit_accounts_for_every_row(spark):
    parsed_df = cleaning.parse_fields(
        cleaning.deduplicate_trades(create_df(spark, SMALL_LOG + INVALID_RECORDS))
    )
    assert cleaning.build_cleaning_audit(parsed_df).first().asDict() == {
        "rows_in": 19,
        "duplicates_removed": 5,
        "null_symbol": 1,
        "null_trade_id": 1,
        "null_price": 2,
        "null_quantity": 1,
        "null_is_buyer_maker": 0,
        "null_timestamp": 1,
        "null_collected_at": 0,
        "null_cells": 6,
        "null_rows_removed": 4,
        "rows_after_nulls": 10,
        "non_positive_removed": 2,
        "rows_out": 8,
    }


def test_rejected_rows_report_first_failed_rule(spark):
    rejected_df = cleaning.get_rejected_trades(
        create_df(spark, SMALL_LOG + INVALID_RECORDS)
    )
    expected = [
        *[
            (seq, "duplicate", first_seq)
            for seq, first_seq in {6: 1, 7: 2, 10: 9, 21: 20, 23: 22}.items()
        ],
        *[(seq, "null_field", None) for seq in (11, 20, 24)],
        *[(seq, "non_positive", None) for seq in (9, 12)],
        (22, "unreadable", None),
    ]
    assert_same_rows(
        rejected_df.select("arrival_seq", "reason", "first_arrival_seq"), expected
    )


def test_unparseable_values_are_checked_after_deduplication(spark):
    expected = [
        (22, "price", 30, "abc"),
        (22, "timestamp", 30, "-1"),
        (24, "quantity", 31, "NaN"),
    ]
    assert_same_rows(
        cleaning.find_unparseable_values(create_df(spark, SMALL_LOG + INVALID_RECORDS)),
        expected,
    )


def test_duplicate_conflicts_are_detected_on_raw_values(spark):
    raw_trades = [
        *(RawTrade(1, "A", 1), RawTrade(2, "A", 1, collected_at="later")),
        *(RawTrade(3, "A", 2), RawTrade(4, "A", 2, price="1.00")),
        *(RawTrade(5, "A", 3, price=None), RawTrade(6, "A", 3, price=None)),
        *(RawTrade(7, "A", 4), RawTrade(8, "A", 4, is_buyer_maker=None)),
        RawTrade(9, None, 1),
    ]
    flagged_df = cleaning.flag_conflicts(create_df(spark, raw_trades)).select(
        "arrival_seq", "copies", "conflicting"
    )
    assert_same_rows(
        flagged_df, [(1, 2, False), (3, 2, True), (5, 2, False), (7, 2, True)]
    )


def test_reconciliation_uses_null_safe_equality(spark):
    feed = [
        RawTrade(1, "A", 1, price=None),
        RawTrade(2, "A", 2, price=None),
        RawTrade(3, "A", 3),
        RawTrade(4, "A", 5),
    ]
    log = [
        *(
            RawTrade(1, "A", 1, price=None),
            RawTrade(2, "A", 2),
            RawTrade(3, "A", 3, timestamp=-1),
            RawTrade(4, "A", 4),
        ),
        RawTrade(5, "A", 5, timestamp=MIDNIGHT_MILLIS - 1),
    ]
    expected = [("A", at(0), 1, 1, 1, 1), ("A", at(-3600), 0, 1, 0, 0)]
    assert_same_rows(
        quality.reconcile_trades(create_df(spark, feed), create_df(spark, log)),
        expected,
    )


def test_profile_orders_strings_lexicographically_and_rounds_percentages_half_up(spark):
    rows = [(str(n) if n else None, n, n < 4, None) for n in range(16)]
    profile_df = profiling.profile_columns(
        create_df(spark, rows, "text string, number long, flag boolean, nothing long")
    )
    expected = [
        ("text", "string", 16, 1, 6.3, None, None, "1", None, None, None, "9"),
        ("number", "bigint", 16, 0, 0.0, 7.5, (68 / 3) ** 0.5, "0", 3, 7, 11, "15"),
        ("flag", "boolean", 16, 0, 0.0, 0.25, None, "false", None, None, None, "true"),
        ("nothing", "bigint", 16, 16, 100.0, *[None] * 7),
    ]
    assert_same_rows(profile_df, expected)


@pytest.mark.parametrize("columns", [("symbol", "timestamp"), ("trade_id", "price")])
def test_profile_supports_cleaned_trades(spark, columns):
    profile_df = profiling.profile_columns(
        create_df(spark, SMALL_LOG_TRADES).select(*columns)
    )
    medians = {"symbol": None, "timestamp": None, "trade_id": 4, "price": 100}
    assert {row.column_name: row.q50 for row in profile_df.collect()} == {
        name: medians[name] for name in columns
    }
