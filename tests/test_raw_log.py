"""Tests for reading raw log files. The truncated, concatenated and wrongly typed records are synthetic."""

import gzip

import pytest

from tapeline.errors import BadDataError, MissingInputError
from tapeline.jobs.inference import load_inferred
from tapeline.jobs.inspection import check_log_files, profile_log
from tapeline.operators.cleaning import clean_trades
from tapeline.schemas import RAW_LOG_LINE
from tapeline.sources import outputs
from tapeline.sources.raw_log import (
    read_numbered_lines,
    read_records_with_position,
    read_raw_log,
)
from tapeline.sources.replay import restore_log_files, restore_raw_log
from tests.builders import SMALL_LOG, RawTrade, create_df, log_line, write_lines
from tests.comparison import assert_same_rows


def make_log_line(trade_id: int, price: str = "1.0") -> str:
    return log_line(RawTrade(0, "A", trade_id, price))


def test_file_order_is_preserved_across_input_splits(spark, tmp_path, settings):
    # The later file is larger, so Spark schedules it first.
    write_lines(
        tmp_path / "a.jsonl",
        [make_log_line(n % 100, str(1 + n // 100)) for n in range(200)],
    )
    write_lines(tmp_path / "b.jsonl", [make_log_line(n % 150, "3") for n in range(450)])
    settings("spark.sql.files.maxPartitionBytes", "3000")
    settings("spark.sql.files.openCostInBytes", "1")

    prices_df = clean_trades(read_raw_log(spark, str(tmp_path))).select(
        "trade_id", "price"
    )
    assert_same_rows(prices_df, [(n, 1.0 if n < 100 else 3.0) for n in range(150)])
    numbered_df = read_numbered_lines(spark, str(tmp_path)).select(
        "file_name", "line_no", "trade_id"
    )
    expected = [("a.jsonl", n + 1, n % 100) for n in range(200)] + [
        ("b.jsonl", n + 1, n % 150) for n in range(450)
    ]
    assert_same_rows(numbered_df, expected)


def test_arrival_seq_field_does_not_override_file_order(spark, tmp_path):
    lines = [
        f'{{"arrival_seq":{seq},{make_log_line(1, str(seq))[1:]}' for seq in (10, 9)
    ]
    write_lines(tmp_path / "log.jsonl", [*lines, make_log_line(1, "8")])
    assert clean_trades(read_raw_log(spark, str(tmp_path))).first().price == 10


def test_order_is_preserved_across_part_file_subfolders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "PARTS_PER_FOLDER", 3)
    restore_raw_log(
        create_df(spark, [RawTrade(-n, "A", n) for n in range(100)]),
        str(tmp_path / "log"),
    )
    assert sorted(path.name for path in tmp_path.glob("log/parts=*")) == [
        f"parts=0000{n}" for n in range(3)
    ]
    positions_df = read_records_with_position(spark, str(tmp_path / "log")).select(
        "position", "trade_id"
    )
    assert_same_rows(positions_df, [(100 - n, n) for n in range(100)])


def test_inferred_schema_includes_every_key_with_most_common_type(spark, tmp_path):
    lines = [
        '{"n":1,"N":"b","x.y":1.5,"tie":true,"deep":{"a":[1]},"none":null}',
        '{"n":"2","N":"\\u00e9","x.y":1e999,"tie":"t"}',
        '{"n":3,"N":7,"x.y":2,"":[]}',
        *("{}", "[1]", '{"torn":', ""),
    ]
    write_lines(tmp_path / "log.jsonl", lines)
    inferred = load_inferred(spark, str(tmp_path), preview_rows=3)
    null_stats = [None] * 7
    expected_profile = [
        ("n", "bigint", 4, 2, 1, 2, 2**0.5, 1, 1, 1, 3, 3, None, None),
        ("x.y", "double", 4, 2, 1, 1.75, 0.125**0.5, 1.5, 1.5, 1.5, 2, 2, None, None),
        ("N", "string", 4, 2, 1, *null_stats, "b", "é"),
        ("tie", "string", 4, 3, 1, *null_stats, "t", "t"),
        ("none", "string", 4, 4, 0, *null_stats, None, None),
        ("deep", "object", 4, 3, 0, *null_stats, None, None),
        ("", "array", 4, 3, 0, *null_stats, None, None),
    ]
    assert_same_rows(inferred.columns, expected_profile)
    assert (inferred.row_count, inferred.column_count, inferred.table.count()) == (
        4,
        7,
        4,
    )
    rows = inferred.first_rows.collect()
    assert [(row["n"], row["N"], row["x.y"]) for row in rows] == [
        (1, "b", 1.5),
        (None, "é", None),
        (3, None, 2),
    ]
    assert rows[0]["deep"].toPython() == {"a": [1]}


def test_corrupt_lines_are_flagged_and_quarantined(spark, tmp_path):
    valid_line = make_log_line(7)
    corrupt_lines = {
        2: valid_line[:30],
        5: valid_line + valid_line,
        6: valid_line.replace(":7,", ':"7",'),
    }
    write_lines(
        tmp_path / "my logs" / "a+b 100%.jsonl",
        [
            valid_line,
            corrupt_lines[2],
            "",
            " \t",
            corrupt_lines[5],
            corrupt_lines[6],
            "{}",
        ],
    )
    log_path = str(tmp_path / "my logs")
    quarantine_path = str(tmp_path / "quarantine")

    lines_df = check_log_files(spark, log_path, quarantine_path).select(
        "file_name", "line_no", "status", "symbol"
    )
    statuses = {1: "ok", 2: "malformed", 5: "malformed", 6: "wrong_type", 7: "ok"}
    assert_same_rows(
        lines_df,
        [
            ("a+b 100%.jsonl", n, status, "A" if n == 1 else None)
            for n, status in statuses.items()
        ],
    )
    with pytest.raises(BadDataError, match="line 2 of a"):
        check_log_files(spark, log_path, quarantine_path, strict=True)
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("line_no", "line"),
        list(corrupt_lines.items()),
    )


def test_reads_single_gzip_file(spark, tmp_path):
    path = tmp_path / "log.jsonl.gz"
    path.write_bytes(
        gzip.compress(f"{make_log_line(1)}\r\n{make_log_line(2)}".encode())
    )
    lines_df = read_numbered_lines(spark, str(path)).select(
        "file_name", "line_no", "trade_id"
    )
    assert_same_rows(lines_df, [("log.jsonl.gz", 1, 1), ("log.jsonl.gz", 2, 2)])


def test_restores_archived_files_with_arbitrary_names(spark, tmp_path):
    file_names = [
        "plain.jsonl",
        "",
        "_hidden",
        ".dot",
        "a/b",
        "x=1",
        "50% + é通",
        "*.gz",
        "007",
    ]
    lines = [
        (-100 * n - file_index, name, make_log_line(n))
        for file_index, name in enumerate(file_names)
        for n in range(30)
    ]
    restore_log_files(create_df(spark, lines, RAW_LOG_LINE), str(tmp_path))
    numbered_df = read_numbered_lines(spark, str(tmp_path)).select(
        "file_name", "line_no", "trade_id"
    )
    assert_same_rows(
        numbered_df, [(name, 30 - n, n) for name in file_names for n in range(30)]
    )


def test_profile_reports_shape_and_first_rows(spark, tmp_path):
    write_lines(tmp_path / "log.jsonl", map(log_line, SMALL_LOG))
    profile = profile_log(spark, str(tmp_path))
    assert (profile.row_count, profile.column_count) == (13, 7)
    assert profile.first_rows.collect() == [raw[1:] for raw in SMALL_LOG[:5]]
    assert profile.columns.filter("column_name = 'price'").first().null_pct == 7.7


def test_missing_log_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw log not found"):
        profile_log(spark, str(tmp_path / "absent"))
