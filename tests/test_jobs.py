"""File-to-file tests for the batch jobs. Malformed lines and failures are simulated."""

import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tapeline.errors import BadDataError, UnsafeSetupError
from tapeline.jobs import (
    cleaning,
    conversion,
    end_to_end,
    inspection,
    maintenance,
    reporting,
    retention,
)
from tapeline.operators import reports
from tapeline.operators.candles import minute_parts
from tapeline.operators.cleaning import (
    build_cleaning_audit,
    deduplicate_trades,
    parse_fields,
)
from tapeline.operators.quality import compare_copies
from tapeline.operators.sql_reports import run_sql
from tapeline.sources import store
from tapeline.sources.clean_export import infer_export_types, read_export, write_export
from tests.builders import (
    MIDNIGHT_MILLIS,
    SMALL_LOG,
    SMALL_LOG_CANDLES,
    SMALL_LOG_TRADES,
    RawTrade,
    Trade,
    at,
    create_df,
    append_parquet_file,
    log_line,
    write_lines,
)
from tests.comparison import assert_same_rows
from tests.plans import get_bytes_read, get_physical_plan


def get_data_file_sizes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_size for path in sorted(folder.rglob("part-*"))}


def test_cleaning_overwrites_export_in_timestamp_order(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log_dir = tmp_path / "log"
    export_dir = tmp_path / "export"
    write_lines(
        log_dir / "a.jsonl", [*map(log_line, SMALL_LOG), "", '{"torn', '{"torn']
    )
    for _ in range(2):
        report = cleaning.export_clean_log(spark, str(log_dir), str(export_dir))

    written = [
        json.loads(line)
        for path in get_data_file_sizes(export_dir)
        for line in path.read_text().splitlines()
    ]
    assert [trade["trade_id"] for trade in written] == [
        trade.trade_id for trade in SMALL_LOG_TRADES
    ]
    assert (written[3]["price"], written[3]["timestamp"]) == (
        105.0,
        "2026-05-30 00:00:47.834",
    )
    assert_same_rows(read_export(spark, str(export_dir)), SMALL_LOG_TRADES)

    metrics = [
        "damaged_lines",
        "rows_in",
        "duplicates_removed",
        "null_price",
        "non_positive_removed",
        "rows_out",
    ]
    assert [report.counts[metric] for metric in metrics] == [2, 13, 3, 1, 2, 7]
    assert report.types["collected_at"] == "timestamp"
    assert report.trades_per_symbol.collect() == [
        ("BNBUSDT", 1),
        ("BTCUSDT", 5),
        ("ETHUSDT", 1),
    ]
    assert [row.trade_id for row in report.earliest_trades.collect()] == [
        1,
        2,
        23,
        3,
        4,
    ]


def test_cleaning_collects_counts_without_extra_spark_jobs(spark, tmp_path):
    write_lines(tmp_path / "a.jsonl", map(log_line, SMALL_LOG))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        _, report = cleaning.clean_log(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # One job parses and shuffles the lines, the other writes the trades.
    assert len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) == 2
    assert (report.counts["rows_in"], report.counts["rows_out"]) == (13, 7)


def test_cleaning_counts_match_audit_for_null_duplicate_and_malformed_rows(
    spark, tmp_path
):
    raw = [
        RawTrade(1, "A", None),
        RawTrade(2, "B", None),
        RawTrade(3, None, 1),
        RawTrade(4, "A", 1),
        RawTrade(5, "A", 2, price="abc"),
    ]
    raw += [
        RawTrade(6, "A", 3, quantity="0"),
        RawTrade(7, "", 4),
        RawTrade(8, "", 4),
        RawTrade(9, "A", 5, collected_at=None),
    ]
    # The malformed lines are synthetic.
    write_lines(
        tmp_path / "log" / "a.jsonl",
        [*map(log_line, raw), "", '{"torn', '{"torn', '{"trade_id":"4"}'],
    )
    report = cleaning.export_clean_log(
        spark, str(tmp_path / "log"), str(tmp_path / "export")
    )

    audit_counts = (
        build_cleaning_audit(parse_fields(deduplicate_trades(create_df(spark, raw))))
        .first()
        .asDict()
    )
    assert list(report.counts.items()) == [
        ("damaged_lines", 3),
        ("unreadable_rows", 1),
        *audit_counts.items(),
    ]
    metrics = [
        "rows_in",
        "duplicates_removed",
        "null_rows_removed",
        "non_positive_removed",
        "rows_out",
    ]
    assert [report.counts[metric] for metric in metrics] == [9, 3, 4, 1, 1]
    assert_same_rows(read_export(spark, str(tmp_path / "export")), [Trade("", 4)])


@pytest.mark.parametrize(
    ("lines", "counted"), [([], {}), (["", "[]"], {"damaged_lines": 1})]
)
def test_log_without_records_reports_zero_counts(spark, tmp_path, lines, counted):
    write_lines(tmp_path / "a.jsonl", lines)
    trades, report = cleaning.clean_log(spark, str(tmp_path))
    assert report.counts == dict.fromkeys(report.counts, 0) | counted
    assert (len(report.counts), trades.count()) == (16, 0)


def test_strict_cleaning_fails_before_writing(spark, tmp_path):
    log_dir = tmp_path / "log"
    export_dir = tmp_path / "export"
    write_lines(log_dir / "a.jsonl", map(log_line, SMALL_LOG))
    cleaning.export_clean_log(spark, str(log_dir), str(export_dir), strict=True)
    original_files = get_data_file_sizes(export_dir)

    write_lines(log_dir / "b.jsonl", [log_line(RawTrade(0, "A", 99, price="abc"))])
    with pytest.raises(BadDataError, match="1 trades with unreadable values"):
        cleaning.export_clean_log(spark, str(log_dir), str(export_dir), strict=True)
    assert get_data_file_sizes(export_dir) == original_files


@pytest.mark.parametrize("output", ["", "log", "log/", "log/export", "other/../log"])
def test_job_rejects_overlapping_input_and_output_paths(spark, tmp_path, output):
    write_lines(tmp_path / "log" / "a.jsonl", map(log_line, SMALL_LOG))
    with pytest.raises(UnsafeSetupError, match="overlaps"):
        cleaning.export_clean_log(
            spark, str(tmp_path / "log"), f"file://{tmp_path}/{output}"
        )


def test_export_statistics_are_sorted_in_report_order(spark, tmp_path):
    write_export(create_df(spark, SMALL_LOG_TRADES), str(tmp_path / "export"))
    statistics = reporting.aggregate_export(spark, str(tmp_path / "export"))
    assert (statistics.trade_count, statistics.candle_count) == (7, 4)
    assert [row[:2] for row in statistics.by_symbol.collect()] == [
        ("BTCUSDT", 507),
        ("ETHUSDT", 21),
        ("BNBUSDT", 6),
    ]
    sides = [
        ("BNBUSDT", "sell", 1),
        ("BTCUSDT", "buy", 3),
        ("BTCUSDT", "sell", 2),
        ("ETHUSDT", "buy", 1),
    ]
    assert [row[:3] for row in statistics.by_side.collect()] == sides
    assert [
        tuple(row.values()) for row in statistics.by_minute.toArrow().to_pylist()
    ] == SMALL_LOG_CANDLES


def test_minute_statistics_count_duplicates_and_break_ties_by_price(spark):
    summary = reports.summarize_trades(
        create_df(
            spark, [Trade("A", 1, 3.0), Trade("A", 1, 2.0, is_buyer_maker=True)] * 2
        )
    )
    assert_same_rows(
        reports.compute_minute_statistics(summary),
        [("A", at(0), 2.0, 3.0, 2.0, 3.0, 4.0, 4)],
    )


def test_conversion_overwrites_table_and_reports_metrics(spark, tmp_path):
    export_dir = tmp_path / "export"
    table_dir = tmp_path / "table"
    write_export(create_df(spark, SMALL_LOG_TRADES), str(export_dir))
    for _ in range(2):
        report = conversion.convert_export(spark, str(export_dir), str(table_dir))
    assert_same_rows(spark.read.parquet(str(table_dir)), SMALL_LOG_TRADES)
    assert all(
        path.name.endswith(".snappy.parquet") for path in get_data_file_sizes(table_dir)
    )
    assert report.sizes["ratio"] == sum(get_data_file_sizes(export_dir).values()) / sum(
        get_data_file_sizes(table_dir).values()
    )
    assert (report.store.row_count, report.store.column_count) == (7, 7)
    assert_same_rows(report.store.earliest_trades, SMALL_LOG_TRADES[:3])


def test_verification_detects_altered_table(spark, tmp_path, monkeypatch):
    def write_one_wrong_price(trades, folder):
        store.write_store(trades.replace(105.0, 105.00000001, "price"), folder)

    monkeypatch.setattr(conversion, "write_store", write_one_wrong_price)
    with pytest.raises(BadDataError, match="does not hold"):
        conversion.store_and_verify(
            create_df(spark, SMALL_LOG_TRADES), str(tmp_path / "table")
        )


def test_footprint_matches_files_on_disk(spark, tmp_path):
    # The first partition is empty, but Spark still writes a file for it.
    trades = create_df(spark, SMALL_LOG_TRADES).filter("trade_id > 1")
    footprint = conversion.measure_footprint(trades, str(tmp_path)).first()
    for file_format in ("jsonl", "parquet"):
        file_sizes = get_data_file_sizes(tmp_path / file_format)
        actual = [
            footprint[f"{file_format}_{metric}"]
            for metric in ("rows", "files", "bytes")
        ]
        assert actual == [6, len(file_sizes), sum(file_sizes.values())]


def test_comparison_counts_duplicates_and_checks_types(spark):
    first, second = Trade("A", 1), Trade("A", 2)
    copies = {
        "altered": create_df(
            spark, [first, second, second._replace(timestamp=at(0.001)), second]
        ),
        "retyped": create_df(spark, [first, first, second]).withColumn(
            "trade_id", col("trade_id").cast("int")
        ),
    }
    comparison = compare_copies(create_df(spark, [first, first, second]), copies)
    assert_same_rows(
        comparison.select(
            "format", "copy_rows", "missing_rows", "extra_rows", "types_match"
        ),
        [("altered", 4, 1, 2, True), ("retyped", 3, 0, 0, False)],
    )


def test_export_types_are_inferred_from_files(spark, tmp_path):
    trades = create_df(spark, SMALL_LOG_TRADES)
    write_export(trades, str(tmp_path))
    assert infer_export_types(spark, str(tmp_path)) == dict(trades.dtypes)
    write_lines(tmp_path / "more.json", ['{"price":"1.5","venue":"X"}'])
    types = infer_export_types(spark, str(tmp_path))
    comparison = compare_copies(
        trades, {"jsonl": read_export(spark, str(tmp_path))}, {"jsonl": types}
    ).first()
    assert (types["price"], comparison.column_count, comparison.types_match) == (
        "double or string",
        8,
        False,
    )


def test_roundtrip_scans_export_once(spark, tmp_path):
    trades = (
        spark.range(20_000, numPartitions=2)
        .crossJoin(create_df(spark, [Trade("A", 1)]).hint("broadcast"))
        .drop("id")
    )
    bytes_before = get_bytes_read(spark)
    comparison = conversion.verify_roundtrip(trades, str(tmp_path)).collect()
    assert (get_bytes_read(spark) - bytes_before) // sum(
        get_data_file_sizes(tmp_path / "jsonl").values()
    ) == 1
    assert [
        (row.copy_rows, row.missing_rows, row.extra_rows) for row in comparison
    ] == [(20_000, 0, 0)] * 2

    reread_plan = get_physical_plan(read_export(spark, str(tmp_path / "jsonl")))
    assert "InMemoryTableScan" not in reread_plan and "concat_ws" not in reread_plan


@pytest.mark.parametrize(
    ("chosen", "rows", "export_columns"),
    [
        ("trade_id <= 2", (3, 3, 0, 0), (7, True)),
        ("trade_id = 3", (1, 0, 1, 0), (6, False)),
        ("true", (7, 4, 4, 1), (7, False)),
        ("false", (0, 0, 0, 0), (7, True)),
    ],
)
def test_roundtrip_reconciles_duplicate_incomplete_and_edge_case_trades(
    spark, tmp_path, chosen, rows, export_columns
):
    lossless = [Trade("A", 1), Trade("A", 1), Trade(' "é\\\n', -(2**63), 1e300, 1e-300)]
    lossy = [Trade(None, 3), Trade("A", None), Trade("A", 4, float("inf"))]
    lossy += [Trade("A", 5, timestamp=at(0).replace(microsecond=500))]
    comparison = conversion.verify_roundtrip(
        create_df(spark, lossless + lossy).filter(chosen), str(tmp_path)
    )
    count_columns = ("source_rows", "copy_rows", "missing_rows", "extra_rows")
    assert_same_rows(
        comparison.select("format", *count_columns, "column_count", "types_match"),
        [("jsonl", *rows, *export_columns), ("parquet", *rows, 7, True)],
    )


def test_roundtrip_flags_only_mismatched_copy(spark, tmp_path, monkeypatch):
    def write_with_missing_row(trades, folder):
        store.write_store(trades.filter("trade_id != 1"), folder)

    monkeypatch.setattr(conversion, "write_store", write_with_missing_row)
    comparison = conversion.verify_roundtrip(
        create_df(spark, SMALL_LOG_TRADES), str(tmp_path)
    )
    assert_same_rows(
        comparison.select("format", "missing_rows"), [("jsonl", 0), ("parquet", 1)]
    )


@pytest.mark.parametrize(
    ("symbol", "candles"), [("BTCUSDT", 2), ("x' OR '1'='1", 1), ("btcusdt", 0)]
)
def test_sql_and_dataframe_reports_match(spark, tmp_path, symbol, candles):
    edge_cases = [
        Trade("x' OR '1'='1", 50, 1.00005, 1.0000005),
        Trade("HUGE", 51, 3e-8, 123456789012345.5),
    ]
    edge_cases += [
        Trade("ABSURD", 52, 1e150, 2.0),
        Trade("ABSURD_PRODUCT", 53, 1e15, 1e15),
    ]
    append_parquet_file(tmp_path, [*SMALL_LOG_TRADES, *edge_cases])
    sql_result, df_result = (
        reporting.analyse_store(spark, str(tmp_path), symbol, use_sql)
        for use_sql in (True, False)
    )
    for sql_report, df_report in zip(
        sql_result.all_reports().values(), df_result.all_reports().values()
    ):
        assert (sql_report.dtypes, sql_report.collect()) == (
            df_report.dtypes,
            df_report.collect(),
        )
    assert sql_result.candles.count() == candles
    assert sql_result.turnover.collect() == [
        ("ABSURD", 1, 1e150, 1e150, 1e150, 2, 2e150),
        ("ABSURD_PRODUCT", 1, 1e15, 1e15, 1e15, 1e15, 1e30),
        ("HUGE", 1, 0, 0, 0, 123456789012345.5, 3703703.67),
        ("ETHUSDT", 1, 21, 21, 21, 40, 840),
        ("BTCUSDT", 5, 101.4, 99, 105, 6, 611),
        ("BNBUSDT", 1, 6, 6, 6, 3, 18),
        ("x' OR '1'='1", 1, 1.0001, 1.0001, 1.0001, 1.000001, 1),
    ]


def test_pipeline_turnover_and_side_balance_share_one_trade_scan(
    spark, tmp_path, monkeypatch
):
    append_parquet_file(tmp_path / "stored_trades.parquet", SMALL_LOG_TRADES)
    monkeypatch.setattr(end_to_end, "publish", lambda table, folder: table)
    lazy_reports = end_to_end.write_reports(spark, str(tmp_path))
    shared_files = set(lazy_reports.turnover.inputFiles())
    assert shared_files == set(lazy_reports.side_balance.inputFiles())
    assert shared_files.isdisjoint(lazy_reports.candles.inputFiles())
    assert spark.read.parquet(*shared_files).count() == 4


@pytest.mark.parametrize("chosen", ["true", "false"])
def test_pipeline_reports_match_standalone_reports_on_edge_cases(
    spark, tmp_path, chosen
):
    amounts = [
        (1.00005, 1.0000005),
        (3e-8, 123456789012345.5),
        (1e15, 1e15),
        (0.0, 1.0),
        (2.0, -1.0),
        (None, 1.0),
    ]
    trades = [
        Trade("A", 1, *pair, is_sell)
        for pair in amounts
        for is_sell in (True, False, None)
    ] * 2
    trades += [
        Trade(None, 2),
        Trade("", None),
        Trade("ABSURD", 3, 1e150),
        Trade("ABSURD", 4, 0.1, 2.0, True),
    ]
    trades += [
        Trade("WORTHLESS", 5, -1.0),
        Trade("BLANK", 6, None, None),
        *SMALL_LOG_TRADES,
    ]
    df = create_df(spark, trades).filter(chosen)
    store.write_store(df, str(tmp_path / "stored_trades.parquet"))
    pipeline_reports = end_to_end.write_reports(spark, str(tmp_path))
    for name, expected in (
        ("turnover", reports.turnover(df)),
        ("side_balance", reports.side_balance(df)),
    ):
        report = getattr(pipeline_reports, name)
        assert (report.dtypes, report.collect()) == (
            expected.dtypes,
            expected.collect(),
        )


def test_rerun_overwrites_chart_tables(spark, tmp_path):
    append_parquet_file(tmp_path / "store", SMALL_LOG_TRADES)
    paths = str(tmp_path / "store"), str(tmp_path / "charts")
    assert_same_rows(reporting.build_charts(spark, *paths).candles, SMALL_LOG_CANDLES)
    charts = reporting.build_charts(spark, *paths, symbols=["BNBUSDT"])
    assert_same_rows(charts.candles, SMALL_LOG_CANDLES[:1])
    assert_same_rows(charts.price_distribution, [("BNBUSDT", 0, 6.0, 6.0, 1)])
    assert [row.volume_label for row in charts.turnover.collect()] == [
        "$840",
        "$611",
        "$18",
    ]


def test_rerun_overwrites_quarantine(spark, tmp_path):
    for records, rejected_count in ((SMALL_LOG, 6), (SMALL_LOG[:6], 1)):
        assert (
            inspection.quarantine_trades(
                create_df(spark, records), str(tmp_path / "quarantine")
            ).count()
            == rejected_count
        )


@pytest.mark.parametrize("by_day", [False, True])
def test_merge_inserts_only_new_trades(spark, tmp_path, by_day):
    folder = tmp_path / "store"
    existing_trade = Trade("OLD", 1, timestamp=at(-1))
    store.write_store(create_df(spark, [existing_trade]), str(folder), by_day)
    original_files = get_data_file_sizes(folder)
    # Simulate an earlier merge that failed after writing its first file.
    store.append_to_store(
        create_df(spark, SMALL_LOG_TRADES[1:3]), str(folder), "capture"
    )

    merges = [
        maintenance.merge_capture(create_df(spark, SMALL_LOG), str(folder))
        for _ in range(2)
    ]
    assert [(merge.inserted, merge.already_stored) for merge in merges] == [
        (4, 3),
        (0, 7),
    ]
    expected = [
        (*existing_trade, "store"),
        *[(*trade, "capture") for trade in SMALL_LOG_TRADES[1:]],
    ]
    assert_same_rows(store.read_store_with_origin(spark, str(folder)), expected)
    assert original_files.items() <= get_data_file_sizes(folder).items()


STORED_TRADES = [
    Trade("A", 1, 10.0, timestamp=at(-30)),
    Trade("A", 2, 11.0, timestamp=at(30)),
    Trade("B", 3, 5.0),
]
CAPTURED_RECORDS = [
    RawTrade(1, "A", 2, "99"),
    RawTrade(2, "A", 4, "9", timestamp=MIDNIGHT_MILLIS + 1000),
    RawTrade(3, "A", 5, "12", timestamp=MIDNIGHT_MILLIS + 60_000),
]
REVISED_CANDLES = [
    ("A", at(-60), 10.0, 10.0, 10.0, 10.0, 1.0, 1, "unchanged"),
    ("B", at(0), 5.0, 5.0, 5.0, 5.0, 1.0, 1, "unchanged"),
    ("A", at(0), 9.0, 11.0, 9.0, 11.0, 2.0, 2, "updated"),
    ("A", at(60), 12.0, 12.0, 12.0, 12.0, 1.0, 1, "inserted"),
]


def test_candle_upsert_is_idempotent_for_repeated_and_overlapping_captures(
    spark, tmp_path
):
    stored_df = create_df(spark, STORED_TRADES)
    folder = str(tmp_path / "candles")
    maintenance.write_candle_table(stored_df, folder)
    unaffected_files = get_data_file_sizes(tmp_path / "candles" / "day=2026-05-29")
    for _ in range(2):
        maintenance.upsert_candles(
            create_df(spark, CAPTURED_RECORDS), stored_df, folder
        )
        assert_same_rows(maintenance.read_candle_table(spark, folder), REVISED_CANDLES)

    overlapping_records = [
        CAPTURED_RECORDS[1],
        RawTrade(4, "A", 6, "13", timestamp=MIDNIGHT_MILLIS + 61_000),
    ]
    maintenance.upsert_candles(create_df(spark, overlapping_records), stored_df, folder)
    expected_candle = ("A", at(60), 12.0, 13.0, 12.0, 13.0, 2.0, 2, "inserted")
    assert_same_rows(
        maintenance.read_candle_table(spark, folder),
        [*REVISED_CANDLES[:3], expected_candle],
    )
    assert (
        unaffected_files
        and get_data_file_sizes(tmp_path / "candles" / "day=2026-05-29")
        == unaffected_files
    )


def test_candle_upsert_after_merge_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    store_dir = str(tmp_path / "store")
    candles_dir = str(tmp_path / "candles")
    plans = []
    store.write_store(create_df(spark, STORED_TRADES), store_dir, by_day=True)
    maintenance.write_candle_table(store.read_store(spark, store_dir), candles_dir)
    maintenance.merge_capture(create_df(spark, CAPTURED_RECORDS), store_dir)

    def spy_on_minute_parts(trades):
        plans.append(get_physical_plan(trades, "formatted"))
        return minute_parts(trades)

    monkeypatch.setattr(maintenance, "minute_parts", spy_on_minute_parts)
    maintenance.upsert_candles(
        create_df(spark, CAPTURED_RECORDS),
        store.read_store_by_day(spark, store_dir),
        candles_dir,
    )
    assert_same_rows(maintenance.read_candle_table(spark, candles_dir), REVISED_CANDLES)
    assert re.search(r"PartitionFilters: .*trade_date#\d+ = 2026-05-30", plans[0])


def test_candle_upsert_recovers_from_partial_write_without_data_loss(
    spark, tmp_path, monkeypatch
):
    stored_df = create_df(spark, STORED_TRADES)
    folder = str(tmp_path / "candles")
    maintenance.write_candle_table(stored_df, folder)
    write_parquet = DataFrameWriter.parquet

    def fail_after_clearing_partition(writer, path, **options):
        if path == folder:
            for file in get_data_file_sizes(tmp_path / "candles" / "day=2026-05-30"):
                file.unlink()
            raise OSError("stopped")
        write_parquet(writer, path, **options)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(DataFrameWriter, "parquet", fail_after_clearing_partition)
        maintenance.upsert_candles(
            create_df(spark, CAPTURED_RECORDS), stored_df, folder
        )
    maintenance.upsert_candles(create_df(spark, CAPTURED_RECORDS), stored_df, folder)
    assert_same_rows(maintenance.read_candle_table(spark, folder), REVISED_CANDLES)


def test_single_day_overwrite_and_read_use_only_one_partition(spark, tmp_path):
    folder = tmp_path / "store"
    store.write_store(create_df(spark, STORED_TRADES), str(folder), by_day=True)
    unaffected_files = get_data_file_sizes(folder / "trade_date=2026-05-29")
    replacement = [
        Trade("C", 7, timestamp=at(86_399.999)),
        Trade("NEXT_DAY", 8, timestamp=at(86_400)),
    ]
    store.replace_day(create_df(spark, replacement), str(folder), date(2026, 5, 30))

    assert_same_rows(
        store.read_store(spark, str(folder)), [STORED_TRADES[0], replacement[0]]
    )
    assert (
        unaffected_files
        and get_data_file_sizes(folder / "trade_date=2026-05-29") == unaffected_files
    )
    partitioned_df = store.read_store_by_day(spark, str(folder))
    single_day_df = run_sql(
        partitioned_df, "SELECT * FROM trades WHERE trade_date = '2026-05-30'"
    )
    assert "PartitionFilters: [isnotnull(trade_date" in get_physical_plan(single_day_df)


def test_replace_day_rejects_unpartitioned_store(spark, tmp_path):
    append_parquet_file(tmp_path, STORED_TRADES)
    with pytest.raises(UnsafeSetupError, match="not laid out by day"):
        store.replace_day(
            create_df(spark, STORED_TRADES), str(tmp_path), date(2026, 5, 30)
        )


def test_archiving_adds_days_and_rejects_overwrite_with_fewer_trades(spark, tmp_path):
    first_store, second_store, third_store, archive_dir = (
        str(tmp_path / name) for name in ("first", "second", "third", "archive")
    )
    store.write_store(create_df(spark, STORED_TRADES), first_store)
    original_files = get_data_file_sizes(tmp_path / "first")
    for _ in range(2):
        report = retention.archive_trades(
            spark, first_store, archive_dir, date(2026, 5, 30), second_store
        )
    assert (report.retired, report.remaining) == (1, 2) and get_data_file_sizes(
        tmp_path / "first"
    ) == original_files
    assert_same_rows(store.read_store(spark, second_store), STORED_TRADES[1:])

    assert (
        retention.archive_trades(
            spark, second_store, archive_dir, date(2026, 5, 31), third_store
        ).remaining
        == 0
    )
    store.append_to_store(create_df(spark, [Trade("LATE", 9)]), third_store, "capture")
    with pytest.raises(BadDataError, match="the store only 1"):
        retention.archive_trades(
            spark, third_store, archive_dir, date(2026, 5, 31), second_store
        )
    candles = retention.read_candle_archive(spark, archive_dir).select(
        "symbol", "minute", "close"
    )
    assert_same_rows(
        candles, [("A", at(-60), 10.0), ("A", at(0), 11.0), ("B", at(0), 5.0)]
    )
