"""End-to-end CLI tests, from synthetic feed messages to reports."""

import pytest

from tapeline.cli import main
from tapeline.plans import catalog
from tests.builders import (
    SMALL_LOG,
    SMALL_LOG_CANDLES,
    SMALL_LOG_TRADES,
    RawTrade,
    Trade,
    append_parquet_file,
    log_line,
    message_of,
    write_lines,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout with table padding stripped."""

    def run_command(*args) -> str:
        assert main(list(map(str, args))) == 0
        return "|".join(cell.rstrip(" ") for cell in capsys.readouterr().out.split("|"))

    return run_command


def test_each_stage_runs_as_standalone_command(run, tmp_path):
    feed, log, export, store = (
        tmp_path / name for name in ("feed", "log", "export", "store")
    )
    append_parquet_file(feed, list(map(message_of, SMALL_LOG)))
    assert "trades_written: 13" in run("collect", feed, log, "--once")
    assert "row_count: 13" in run("profile", log)
    assert "rows_out: 8" in run("clean", log, export, "--per-symbol")
    assert "rows_out: 7" in run("clean", log, export)
    assert "|BTCUSDT|buy|3|3.5|" in run("aggregate", export, "--report", "side")
    assert "ratio:" in run("convert", export, store)
    assert "|BTCUSDT|5|101.4|99.0|105.0|6.0|611.0|" in run("analyse", store)
    assert "|5|" in run(
        "sql",
        store,
        "SELECT count(*) FROM trades WHERE symbol = :s",
        "--param",
        "s",
        "BTCUSDT",
    )
    assert "|BTCUSDT|5|101.4|611.0|" in run("sql", store, "short-turnover")
    assert "|ETHUSDT|1|2|0|1.0|1.0|" in run(
        "backtest", store, tmp_path / "orders", "--fast", 1, "--slow", 2
    )
    assert "retired: 7" in run(
        "retire", store, tmp_path / "archive", "2026-05-31", tmp_path / "recent"
    )
    assert "|$840|" in run("charts", store, tmp_path / "charts")


def test_named_queries_run_on_pipeline_output(run, spark, tmp_path):
    append_parquet_file(tmp_path / "feed", list(map(message_of, SMALL_LOG)))
    assert "trades_collected: 13" in run(
        "run-all", tmp_path / "feed", tmp_path / "data"
    )
    assert "rows_out: 7" in run("rebuild", tmp_path / "data")
    assert "|ETHUSDT|buy|1|40.0|21.0|" in run("report", tmp_path / "data")
    run("query", "minute_candles", tmp_path / "data", "--output", tmp_path / "result")
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), SMALL_LOG_CANDLES)
    assert [line.split(":")[0] for line in run("queries").splitlines()] == list(
        catalog()
    )


def test_inspection_and_maintenance_commands(run, tmp_path):
    log, store, candles, partitioned = (
        tmp_path / name for name in ("log", "store", "candles", "days")
    )
    write_lines(
        log / "a.jsonl",
        [*map(log_line, [*SMALL_LOG, RawTrade(0, "A", 99, price="n/a")]), '{"torn'],
    )
    append_parquet_file(store, SMALL_LOG_TRADES[:2])
    assert "|a.jsonl|malformed|1|" in run("check-lines", log, tmp_path / "damaged")
    assert "|price|null|1|" in run("infer-schema", log)
    assert "|trade_id|bigint|14|0|0|" in run("profile", log, "--infer")
    assert "|price|99|n/a|" in run("check-values", log)
    assert "|duplicate|3|" in run("quarantine", log, tmp_path / "rejected")
    assert "|a.jsonl|1|15|0|14|1|" in run("load", log, tmp_path / "loaded")
    assert "merged_folders: 0" in run("compact", tmp_path / "loaded" / "trades")
    assert "|unchanged|1|" in run("candles", store, candles)
    assert "|inserted|3|" in run("candles", store, candles, "--capture", log)
    assert "inserted: 5" in run("merge", log, store)
    assert run("partition", store, partitioned) == run(
        "partition", store, partitioned, "--day", "2026-05-30"
    )


def test_saved_sketches_and_models_are_reused(run, tmp_path):
    log, store, sketches, model = (
        tmp_path / name for name in ("log", "store", "sketches", "model")
    )
    write_lines(log / "a.jsonl", map(log_line, SMALL_LOG))
    assert "|BTCUSDT|2026-05-30|6|5|" in run("sketch", log, sketches)
    assert "|BTCUSDT|6|5|" in run("count-distinct", sketches)
    assert "BTCUSDT" not in run("count-distinct", sketches, "--first-day", "2026-05-31")

    append_parquet_file(store, SMALL_LOG_TRADES)
    assert "tick_rule_accuracy:" in run("train", "side", store, model)
    assert "|p_buy|predicted_side|" in run(
        "score", "side", store, model, tmp_path / "scored"
    )
    assert main(["train", "side", str(store), str(model)]) == 1


@pytest.mark.parametrize(
    ("job", "rows", "shown"),
    [
        (
            "clean-to-store",
            list(map(message_of, SMALL_LOG)),
            "|BNBUSDT|23|6.0|3.0|true|",
        ),
        (
            "sessions",
            list(map(message_of, SMALL_LOG)),
            "|bnbusdt|2026-05-30 00:10:00.75|2026-05-30 00:10:00.75|3|",
        ),
        (
            "candles",
            SMALL_LOG,
            "|BTCUSDT|2026-05-30 00:00:00|100.0|105.0|99.0|99.0|5.0|4|",
        ),
        ("ticker", SMALL_LOG, "|BTCUSDT|102.0|2026-05-30 00:01:00|5|5|"),
        ("price-jumps", SMALL_LOG, "|105.0|99.0|"),
        (
            "late-trades",
            [RawTrade(1, "A", 1), RawTrade(2, "A", 2, timestamp=0)],
            "|2|A|2|1970-01-01 00:00:00|",
        ),
        ("side-balance", SMALL_LOG_TRADES[:1], "|BTCUSDT|2026-05-29 23:56:00|1|0|"),
        (
            "followups",
            [Trade("BTCUSDT", 99, 1e4), *SMALL_LOG_TRADES],
            "|10000.0|3|2.5|0.5|",
        ),
    ],
)
def test_stream_command_updates_and_prints_each_live_table(
    run, tmp_path, job, rows, shown
):
    append_parquet_file(tmp_path / "inbox", rows)
    assert shown in run("stream", job, tmp_path / "inbox", tmp_path / "live", "--once")


@pytest.mark.usefixtures("spark")
def test_missing_input_exits_with_error_message(tmp_path, capsys):
    assert main(["profile", str(tmp_path / "absent")]) == 1
    assert capsys.readouterr().err.startswith("tapeline: raw log not found")
