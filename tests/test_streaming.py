"""Tests for streaming jobs across micro-batches and restarts, using synthetic messages and injected failures."""

import json
import os
import threading
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tapeline.errors import UnsafeSetupError
from tapeline.jobs.end_to_end import run_pipeline
from tapeline.schemas import TRADE_FIELDS
from tapeline.sources import batch_table
from tapeline.sources.feeds import stream_feeds, stream_table
from tapeline.sources.raw_log import read_raw_log
from tapeline.sources.store import read_store
from tapeline.streaming import alerts, cleaner, followups, live_tables, loader, sessions
from tapeline.streaming.collector import Collector
from tapeline.streaming.runner import run_available_now, run_until_stopped
from tests.builders import (
    MIDNIGHT_MILLIS,
    SCHEMAS,
    SMALL_LOG,
    SMALL_LOG_CANDLES,
    SMALL_LOG_TRADES,
    Message,
    RawTrade,
    Trade,
    at,
    append_parquet_file,
    log_line,
    message_of,
    write_lines,
)
from tests.comparison import assert_same_rows

# Covers duplicates within and across batches, a batch containing only a duplicate, and a late-arriving trade.
LOG_BATCHES = [
    SMALL_LOG[:3],
    SMALL_LOG[3:9][::-1],
    SMALL_LOG[9:10],
    [RawTrade(14, "LATER", 23), *SMALL_LOG[10:]],
]
MESSAGE_BATCHES = [list(map(message_of, batch)) for batch in LOG_BATCHES]


@pytest.fixture
def second_batch_crashes(monkeypatch):
    """Make any job fail once, after it writes its second micro-batch but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    pending_errors = [OSError("staged crash")]

    def foreach_batch_with_crash(writer, process_batch):
        def process_batch_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and pending_errors:
                raise pending_errors.pop()

        return original_foreach_batch(writer, process_batch_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)


@pytest.fixture
def run_with_crash(spark, tmp_path, monkeypatch, second_batch_crashes):
    """Provide a function that runs a job once per batch, with a crash and compaction, and returns its output path."""
    monkeypatch.setattr(batch_table, "MERGED_BATCHES", (2,))

    def run(build_job, batches) -> str:
        input_path = tmp_path / "inbox"
        output_path = str(tmp_path / "output")
        for batch_id, rows in enumerate(batches):
            append_parquet_file(input_path, rows)
            stream_df = stream_table(spark, str(input_path), SCHEMAS[type(rows[0])])
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="staged crash"):
                    run_available_now(build_job(stream_df, output_path))
            run_available_now(build_job(stream_df, output_path))
        return output_path

    return run


def test_collector_logs_each_trade_exactly_once(spark, run_with_crash):
    output_path = run_with_crash(
        lambda messages_df, log_path: Collector(log_path).job(messages_df),
        MESSAGE_BATCHES,
    )
    expected = [raw[1:] for batch in LOG_BATCHES for raw in batch]
    assert_same_rows(read_raw_log(spark, output_path).drop("arrival_seq"), expected)


def test_log_contains_only_raw_fields_in_arrival_order(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for parity in (1, 0):
        append_parquet_file(
            tmp_path / "feed",
            [
                message_of(RawTrade(n, "A", n, price=None))
                for n in range(198 + parity, -1, -2)
            ],
        )
    run_available_now(
        Collector(str(tmp_path / "log")).job(
            stream_feeds(spark, [str(tmp_path / "feed")])
        )
    )
    files = sorted(tmp_path.glob("log/*/*/part-*"))
    records = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    assert len(files) > 1 and {tuple(record) for record in records} == {TRADE_FIELDS}
    assert [record["trade_id"] for record in records] == list(range(200))


def test_text_feeds_are_ordered_by_mtime_and_line_and_use_processing_time(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "2000")
    initial_trades = [RawTrade(0, "A", 1, "100"), RawTrade(0, "A", 2, "102")]
    later_trades = [
        RawTrade(0, "A", 3, "101"),
        *(RawTrade(0, "A", 1 + n % 3, "999") for n in range(200)),
    ]
    for mtime, (path, records) in enumerate(
        {"z/0001.txt": initial_trades, "a/0002.txt": later_trades}.items(), start=10**9
    ):
        write_lines(tmp_path / path, [message_of(raw).value for raw in records])
        os.utime(tmp_path / path, (mtime, mtime))
    started_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    report = run_pipeline(
        spark,
        [str(tmp_path / "a"), str(tmp_path / "z")],
        str(tmp_path / "chain"),
        as_text=True,
    )
    assert_same_rows(
        report.reports.candles, [("A", at(0), 100.0, 102.0, 100.0, 101.0, 3.0, 3)]
    )
    assert (
        read_raw_log(spark, str(tmp_path / "chain" / "raw_log")).first().collected_at
        >= started_at
    )


def test_backlog_files_form_one_batch_regardless_of_mtime(spark, tmp_path):
    for raw in (RawTrade(2, "A", 1, "999"), RawTrade(1, "A", 1, "100")):
        append_parquet_file(tmp_path / "inbox", [raw])
    output_path = str(tmp_path / "candles")
    run_available_now(
        live_tables.live_candles(
            stream_table(spark, str(tmp_path / "inbox"), SCHEMAS[RawTrade]), output_path
        )
    )
    assert live_tables.read_live_candles(spark, output_path).first().open == 100


def test_collector_merges_feeds_counts_trades_and_skips_empty_batches(spark, tmp_path):
    feed_paths = [tmp_path / "first", tmp_path / "second"]
    log_path = tmp_path / "log"

    def run_collector() -> int:
        collector = Collector(str(log_path))
        run_available_now(
            collector.job(stream_feeds(spark, list(map(str, feed_paths))))
        )
        return collector.trades_written

    for feed_path, messages in zip(feed_paths, MESSAGE_BATCHES):
        append_parquet_file(feed_path, messages)
    assert run_collector() == 9
    append_parquet_file(
        feed_paths[0],
        [
            Message(50, "first", at(0), '{"result":null,"id":1}'),
            Message(51, "first", at(0), None),
        ],
    )
    assert run_collector() == 0
    assert [path.name for path in log_path.glob("batch=*")] == ["batch=000000000000"]
    assert all(path.stat().st_size for path in log_path.rglob("part-*"))


def test_collector_drains_pending_messages_on_shutdown(spark, tmp_path):
    feed_path = tmp_path / "btcusdt"
    collector = Collector(str(tmp_path / "log"))
    stop_event = threading.Event()
    payloads = [message_of(raw).value for raw in SMALL_LOG]
    write_lines(feed_path / "1.txt", payloads[:5])

    def write_remaining_and_stop():
        deadline = time.monotonic() + 60
        while not collector.trades_written and time.monotonic() < deadline:
            time.sleep(0.1)
        write_lines(feed_path / "2.txt", payloads[5:])
        stop_event.set()

    threading.Thread(target=write_remaining_and_stop).start()
    run_until_stopped(
        collector.job(stream_feeds(spark, [str(feed_path)], as_text=True)),
        stop_event,
        interval=timedelta(days=365),
    )
    assert collector.trades_written == len(SMALL_LOG)
    logged_rows = (
        read_raw_log(spark, collector.log_folder).orderBy("arrival_seq").collect()
    )
    assert [row[1:7] for row in logged_rows] == [raw[1:7] for raw in SMALL_LOG]


def test_new_stream_rejects_non_empty_output_folder(spark, tmp_path):
    append_parquet_file(tmp_path / "feed", MESSAGE_BATCHES[0])
    write_lines(tmp_path / "log" / "batch=000000000000" / "part-0.json", ["{}"])
    with pytest.raises(UnsafeSetupError, match="empty output folder"):
        Collector(str(tmp_path / "log")).job(
            stream_feeds(spark, [str(tmp_path / "feed")])
        )


def test_pipeline_is_safe_to_rerun(spark, tmp_path):
    feed_path = tmp_path / "feed"
    collected_counts = []
    for new_batches in (MESSAGE_BATCHES[:2], MESSAGE_BATCHES[2:], []):
        for messages in new_batches:
            append_parquet_file(feed_path, messages)
        report = run_pipeline(spark, [str(feed_path)], str(tmp_path / "chain"))
        collected_counts.append(report.trades_collected)
    assert collected_counts == [9, 5, 0]
    assert (
        report.rebuild.cleaning.counts["duplicates_removed"],
        report.rebuild.store.row_count,
    ) == (4, 7)
    assert_same_rows(report.reports.candles, SMALL_LOG_CANDLES)
    assert [row.volume_usd for row in report.reports.turnover.collect()] == [
        840,
        611,
        18,
    ]
    assert report.reports.side_balance.count() == 4


def test_streaming_deduplication_keeps_first_occurrence(spark, run_with_crash):
    batches_with_redelivery = [*MESSAGE_BATCHES, MESSAGE_BATCHES[0]]
    assert_same_rows(
        read_store(
            spark, run_with_crash(cleaner.clean_to_store, batches_with_redelivery)
        ),
        SMALL_LOG_TRADES,
    )


def test_live_candles_include_late_trades(spark, run_with_crash):
    output_path = run_with_crash(live_tables.live_candles, LOG_BATCHES)
    assert_same_rows(
        live_tables.read_live_candles(spark, output_path), SMALL_LOG_CANDLES
    )


def test_late_trade_does_not_overwrite_last_price(spark, run_with_crash):
    batches = [
        [RawTrade(1, "A", 1, "5"), RawTrade(2, "B", 2, "7")],
        [RawTrade(3, "A", 3, "4", timestamp=MIDNIGHT_MILLIS - 1)],
    ]
    ticker_df = live_tables.read_ticker_board(
        spark, run_with_crash(live_tables.ticker_board, batches)
    )
    assert_same_rows(
        ticker_df,
        [
            ("A", 5.0, at(0), 1, 2, 4.0, 5.0, 2.0, 9.0),
            ("B", 7.0, at(0), 2, 1, 7.0, 7.0, 1.0, 7.0),
        ],
    )


def test_sliding_balance_spans_midnight(spark, run_with_crash):
    batches = [
        [Trade("A", 1, quantity=3.0, timestamp=at(60))],
        [Trade("A", 2, is_buyer_maker=True, timestamp=at(59))],
    ]
    expected = [
        ("A", at(-240), 0, 1, 0.0, 1.0, 0.0),
        *[("A", at(start), 1, 1, 3.0, 1.0, 0.75) for start in (-180, -120, -60, 0)],
        ("A", at(60), 1, 0, 3.0, 0.0, 1.0),
    ]
    output_path = run_with_crash(live_tables.sliding_balance, batches)
    assert_same_rows(live_tables.read_sliding_balance(spark, output_path), expected)


def test_session_stays_open_across_gap_of_exactly_five_minutes(spark, run_with_crash):
    after_timeout = at(900) + timedelta(microseconds=1)
    arrivals_by_batch = [
        [("a", at(0)), ("a", at(300)), ("b", at(0)), ("b", at(600))],
        [("a", at(600)), ("a", at(600))],
        [("a", after_timeout), ("b", at(300))],
    ]
    batches = [
        [Message(0, feed, received_at, None) for feed, received_at in batch]
        for batch in arrivals_by_batch
    ]
    expected = [
        ("a", at(0), at(600), 4),
        ("a", after_timeout, after_timeout, 1),
        ("b", at(0), at(600), 3),
    ]
    assert_same_rows(
        sessions.read_sessions(spark, run_with_crash(sessions.track_sessions, batches)),
        expected,
    )


def test_price_jump_alerts_retain_last_price_across_batches_without_new_trades(
    spark, run_with_crash
):
    batches = [
        [
            RawTrade(2, "A", 2, "100"),
            RawTrade(1, "A", 1, "99.5"),
            RawTrade(3, "B", 3, "10"),
        ],
        [
            RawTrade(4, "B", 4, "20"),
            RawTrade(5, "A", 1, "500"),
            RawTrade(6, "A", 5, "0"),
        ],
        [RawTrade(7, "A", 2, "500")],
        [RawTrade(8, "A", 6, "98"), RawTrade(9, "B", 7, "20.1")],
    ]
    actual_df = alerts.read_price_jump_alerts(
        spark, run_with_crash(alerts.price_jump_alerts, batches)
    )
    assert_same_rows(
        actual_df,
        [(4, "B", 4, at(0), 20.0, 10.0, 1.0), (8, "A", 6, at(0), 98.0, 100.0, -0.02)],
    )


def test_each_row_is_routed_to_late_or_on_time_table(spark, run_with_crash):
    def make_lagged_trade(seq: int, symbol: str | None, lag_ms: int) -> RawTrade:
        return RawTrade(seq, symbol, None, timestamp=MIDNIGHT_MILLIS - lag_ms)

    batches = [
        [make_lagged_trade(1, "A", 0), make_lagged_trade(2, None, 0)],
        [
            make_lagged_trade(3, "A", 60_000),
            make_lagged_trade(4, "A", 60_001),
            make_lagged_trade(5, None, 99_000),
            make_lagged_trade(6, "A", -30_000),
        ],
        [
            RawTrade(7, "A", 1, timestamp=-1),
            make_lagged_trade(8, "B", 99_000),
            make_lagged_trade(9, "A", 31_000),
        ],
    ]
    output_path = run_with_crash(alerts.route_late_trades, batches)
    expected_late = [
        (4, "A", None, at(-60.001), at(0), 60_001),
        (9, "A", None, at(-31), at(30), 61_000),
    ]
    assert_same_rows(alerts.read_late_trades(spark, output_path), expected_late)
    expected_on_time = [
        raw for batch in batches for raw in batch if raw.arrival_seq not in (4, 9)
    ]
    assert_same_rows(alerts.read_on_time_trades(spark, output_path), expected_on_time)


def test_large_trade_followups_are_counted_regardless_of_arrival_order(
    spark, run_with_crash
):
    def make_small_trade(trade_id: int, seconds: float, is_sell: bool = False) -> Trade:
        return Trade("A", trade_id, 1.0, float(trade_id), is_sell, at(seconds))

    batches = [
        [
            make_small_trade(1, 59),
            make_small_trade(2, 59.001),
            Trade("B", 100, 10_000.0),
        ],
        [
            Trade("A", 101, 10_000.0, timestamp=at(-1)),
            make_small_trade(4, -1),
            make_small_trade(8, -0.999, is_sell=True),
        ],
        [make_small_trade(16, 30), make_small_trade(32, 86_400)],
    ]
    actual_df = followups.read_followups(
        spark, run_with_crash(followups.large_trade_followups, batches)
    )
    assert_same_rows(
        actual_df,
        [
            (100, "B", at(0), 10_000.0, 0, 0.0, 0.0),
            (101, "A", at(-1), 10_000.0, 3, 17.0, 8.0),
        ],
    )


@pytest.mark.usefixtures("second_batch_crashes")
def test_each_log_file_is_loaded_exactly_once(spark, tmp_path):
    log_path = tmp_path / "log"
    output_path = tmp_path / "loaded"
    lines = list(map(log_line, SMALL_LOG))

    def run_loader():
        run_available_now(loader.load_log_files(spark, str(log_path), str(output_path)))

    write_lines(log_path / "a.jsonl", [*lines[:5], " ", lines[5][:20]])
    run_loader()
    write_lines(log_path / "b.jsonl", lines[5:])
    write_lines(log_path / "c.jsonl", ['{"symbol":1}'])
    with pytest.raises(StreamingQueryException, match="staged crash"):
        run_loader()
    run_loader()
    run_loader()

    expected_ledger = [
        ("a.jsonl", 1, 7, 1, 5, 1),
        ("b.jsonl", 2, 8, 0, 8, 0),
        ("c.jsonl", 2, 1, 0, 0, 1),
    ]
    assert_same_rows(loader.read_ledger(spark, str(output_path)), expected_ledger)
    trades_df = spark.read.parquet(str(output_path / "trades")).drop(
        "file_name", "batch"
    )
    assert_same_rows(trades_df, [raw[1:] for raw in SMALL_LOG])
    quarantined_df = spark.read.parquet(str(output_path / "quarantine")).select("line")
    assert_same_rows(quarantined_df, [(lines[5][:20],), ('{"symbol":1}',)])


def test_late_arriving_file_with_old_mtime_is_loaded(spark, tmp_path):
    log_path = tmp_path / "log"
    output_path = str(tmp_path / "loaded")
    for name, age in {
        "today.jsonl": timedelta(0),
        "restored.jsonl": timedelta(days=400),
    }.items():
        write_lines(log_path / name, ["{}"])
        os.utime(log_path / name, (time.time() - age.total_seconds(),) * 2)
        run_available_now(loader.load_log_files(spark, str(log_path), output_path))
    ledger_df = loader.read_ledger(spark, output_path).select("file_name", "run_no")
    assert_same_rows(ledger_df, [("today.jsonl", 1), ("restored.jsonl", 2)])
