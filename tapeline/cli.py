"""Collect, clean, store and analyse exchange trades on Spark."""

import argparse
import dataclasses
import logging
import signal
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from threading import Event
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tapeline import plans, schemas
from tapeline.errors import TapelineError, UnsafeSetupError
from tapeline.jobs import (
    cleaning,
    conversion,
    end_to_end,
    inference,
    inspection,
    maintenance,
    reporting,
    retention,
)
from tapeline.models import activity, backtest, regimes, trade_side
from tapeline.operators import sketches
from tapeline.operators.cleaning import (
    ID_KEYS,
    SYMBOL_AND_ID_KEYS,
    find_unparseable_values,
)
from tapeline.operators.json_records import infer_field_types
from tapeline.operators.sql_reports import REPORTS, run_sql
from tapeline.scratch import materialize, scratch_scope
from tapeline.session import build_session
from tapeline.sources import feeds, store
from tapeline.sources.archive import TABLES, get_table_path
from tapeline.sources.batch_table import BatchTable
from tapeline.sources.filesystem import exists, require_disjoint_paths, require_input
from tapeline.sources.outputs import publish
from tapeline.sources.raw_log import read_log_text, read_raw_log
from tapeline.streaming import (
    alerts,
    cleaner,
    followups,
    live_tables,
    loader,
    runner,
    sessions,
)
from tapeline.streaming.collector import Collector

# Streaming job name -> (input schema, job builder, output table reader).
STREAM_JOBS = {
    "clean-to-store": (schemas.FEED_MESSAGE, cleaner.clean_to_store, store.read_store),
    "sessions": (schemas.FEED_MESSAGE, sessions.track_sessions, sessions.read_sessions),
    "candles": (
        schemas.SEQUENCED_RAW_TRADE,
        live_tables.live_candles,
        live_tables.read_live_candles,
    ),
    "ticker": (
        schemas.SEQUENCED_RAW_TRADE,
        live_tables.ticker_board,
        live_tables.read_ticker_board,
    ),
    "price-jumps": (
        schemas.SEQUENCED_RAW_TRADE,
        alerts.price_jump_alerts,
        alerts.read_price_jump_alerts,
    ),
    "late-trades": (
        schemas.SEQUENCED_RAW_TRADE,
        alerts.route_late_trades,
        alerts.read_late_trades,
    ),
    "side-balance": (
        schemas.TRADE,
        live_tables.sliding_balance,
        live_tables.read_sliding_balance,
    ),
    "followups": (
        schemas.TRADE,
        followups.large_trade_followups,
        followups.read_followups,
    ),
}

# Model name -> (function that trains and saves the model, function that scores with a saved model).
MODELS = {
    "side": (trade_side.learn_sides, trade_side.predict_sides),
    "activity": (activity.learn_activity, activity.forecast_activity),
    "regimes": (regimes.learn_regimes, regimes.label_regimes),
}

ARGUMENTS: dict[str, dict[str, Any]] = {
    "feeds": {"nargs": "+", "help": "folders in which message files land"},
    "inbox": {"help": "folder in which Parquet files land"},
    "log": {"help": "raw JSON-lines log"},
    "export": {"help": "clean JSON-lines export"},
    "store": {"help": "Parquet trade table"},
    "archive": {"help": "folder of <table>.parquet tables"},
    "output": {"help": "folder to write to"},
    "folder": {"help": "output folder of run-all"},
    "statement": {
        "help": f"Spark SQL over the view `trades`, or one of the reports {', '.join(REPORTS)}"
    },
    "table": {"help": "Parquet table to which a stream adds batch folders"},
    "candle_archive": {"help": "Parquet folder with the candles of retired trades"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first day whose trades stay, as YYYY-MM-DD",
    },
    "sketches": {"help": "Parquet folder of daily id sketches"},
    "model": {"choices": list(MODELS)},
    "model_folder": {"help": "folder of the saved model"},
    "job": {"choices": list(STREAM_JOBS)},
    "name": {
        "choices": list(plans.catalog()),
        "metavar": "name",
        "help": "one of those that `queries` lists",
    },
    "--text": {
        "action": "store_true",
        "help": "the files hold one bare message per line, not Parquet",
    },
    "--once": {"action": "store_true", "help": "process what has landed, then stop"},
    "--interval": {
        "type": float,
        "default": runner.FLUSH_INTERVAL.total_seconds(),
        "help": "seconds between batches (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of skipping it",
    },
    "--per-symbol": {
        "dest": "keys",
        "action": "store_const",
        "const": SYMBOL_AND_ID_KEYS,
        "default": ID_KEYS,
        "help": "treat trades as copies only if their symbols match too",
    },
    "--report": {
        "choices": ["symbol", "side", "minute"],
        "help": "show only this report",
    },
    "--symbol": {
        "default": reporting.MAIN_SYMBOL,
        "help": "symbol of the candles (default: %(default)s)",
    },
    "--symbols": {
        "nargs": "+",
        "default": reporting.CHART_SYMBOLS,
        "help": "symbols to chart",
    },
    "--no-sql": {
        "action": "store_true",
        "help": "use the DataFrame forms of the reports",
    },
    "--param": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "bind :NAME",
    },
    "--capture": {"help": "raw log to apply to the existing candle table"},
    "--day": {
        "type": date.fromisoformat,
        "help": "replace only this day, given as YYYY-MM-DD",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first day to count, as YYYY-MM-DD",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last day to count, as YYYY-MM-DD",
    },
    "--fast": {
        "nargs": "+",
        "type": int,
        "default": backtest.FAST_SPANS,
        "help": "spans of the fast average",
    },
    "--slow": {
        "nargs": "+",
        "type": int,
        "default": backtest.SLOW_SPANS,
        "help": "spans of the slow average",
    },
    "--fee": {
        "type": float,
        "default": backtest.FEE,
        "help": "share of the capital per order (default: %(default)s)",
    },
    "--infer": {
        "action": "store_true",
        "help": "load every key found, with inferred types, not the seven raw fields",
    },
    "--output": {"help": "replace this Parquet folder with the whole result"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to print of each table (default: %(default)s)",
    },
    "--master": {"help": "Spark master, if not started through spark-submit"},
}

Handler = Callable[[SparkSession, Namespace], Any]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    """Register a subcommand. The handler's return value is printed and its docstring is used as the help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, (*arguments, "--rows", "--master")
        return handler

    return register


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    """Run a streaming job once over the available data, or continuously until SIGINT or SIGTERM."""
    if args.once:
        runner.run_available_now(writer)
        return
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    runner.run_until_stopped(writer, stop_event, timedelta(seconds=args.interval))


@_register_command("collect", "feeds", "log", "--text", "--once", "--interval")
def _collect(spark: SparkSession, args: Namespace) -> Any:
    """Append trades from the feeds to the raw log."""
    for folder in args.feeds:
        require_disjoint_paths(spark, folder, args.log)
    collector = Collector(args.log)
    _run_stream(collector.job(feeds.stream_feeds(spark, args.feeds, args.text)), args)
    return {"trades_written": collector.trades_written}


@_register_command("profile", "log", "--infer")
def _profile(spark: SparkSession, args: Namespace) -> Any:
    """Show the shape, first rows and column statistics of a raw log."""
    if args.infer:
        return {
            name: value
            for name, value in vars(inference.load_inferred(spark, args.log)).items()
            if name != "table"
        }
    return inspection.profile_log(spark, args.log)


@_register_command("infer-schema", "log")
def _infer_schema(spark: SparkSession, args: Namespace) -> Any:
    """Show the fields in a raw log with their JSON types and frequencies."""
    return infer_field_types(read_log_text(spark, args.log), "value").orderBy(
        "field_name", "json_type"
    )


@_register_command("check-lines", "log", "output", "--strict")
def _check_lines(spark: SparkSession, args: Namespace) -> Any:
    """Count valid and malformed lines per log file, and quarantine the malformed ones."""
    lines_df = inspection.check_log_files(spark, args.log, args.output, args.strict)
    return (
        lines_df.groupBy("file_name", "status").count().orderBy("file_name", "status")
    )


@_register_command("check-values", "log", "--per-symbol")
def _check_values(spark: SparkSession, args: Namespace) -> Any:
    """List the unparseable values that would fail cleaning in strict mode."""
    return find_unparseable_values(read_raw_log(spark, args.log), args.keys)


@_register_command("quarantine", "log", "output")
def _quarantine(spark: SparkSession, args: Namespace) -> Any:
    """Quarantine the records that cleaning rejects, with the reason for each."""
    require_disjoint_paths(spark, args.log, args.output)
    rejected_df = inspection.quarantine_trades(
        materialize(read_raw_log(spark, args.log)), args.output
    )
    return rejected_df.groupBy("reason").count().orderBy("reason")


@_register_command("clean", "log", "export", "--strict", "--per-symbol")
def _clean(spark: SparkSession, args: Namespace) -> Any:
    """Clean a raw log and export the resulting trades."""
    return cleaning.export_clean_log(
        spark, args.log, args.export, args.strict, args.keys
    )


@_register_command("aggregate", "export", "--report")
def _aggregate(spark: SparkSession, args: Namespace) -> Any:
    """Aggregate a clean export by symbol, by side and by minute."""
    statistics = reporting.aggregate_export(spark, args.export)
    return getattr(statistics, f"by_{args.report}") if args.report else statistics


@_register_command("convert", "export", "store")
def _convert(spark: SparkSession, args: Namespace) -> Any:
    """Convert a clean export into the trade table and verify it."""
    return conversion.convert_export(spark, args.export, args.store)


@_register_command("analyse", "store", "--symbol", "--no-sql")
def _analyse(spark: SparkSession, args: Namespace) -> Any:
    """Show turnover, buy/sell balance and one symbol's candles."""
    return reporting.analyse_store(
        spark, args.store, args.symbol, use_sql=not args.no_sql
    ).all_reports()


@_register_command("sql", "store", "statement", "--param")
def _sql(spark: SparkSession, args: Namespace) -> Any:
    """Run SQL directly on the trade table. Filtering on trade_date prunes partitions if it is partitioned by day."""
    statement = REPORTS.get(args.statement, args.statement)
    return run_sql(
        store.read_store_by_day(spark, args.store), statement, dict(args.param)
    )


@_register_command("charts", "store", "output", "--symbols")
def _charts(spark: SparkSession, args: Namespace) -> Any:
    """Write the source tables for the candlestick, price distribution and turnover charts."""
    return reporting.build_charts(spark, args.store, args.output, args.symbols)


@_register_command("run-all", "feeds", "output", "--text")
def _run_all(spark: SparkSession, args: Namespace) -> Any:
    """Run the end-to-end pipeline: collect, clean, store and report."""
    return end_to_end.run_pipeline(spark, args.feeds, args.output, args.text)


@_register_command("rebuild", "folder")
def _rebuild(spark: SparkSession, args: Namespace) -> Any:
    """Run only the second stage of run-all: rebuild the trade table from the log and verify it."""
    return end_to_end.rebuild_store(spark, args.folder)


@_register_command("report", "folder")
def _report(spark: SparkSession, args: Namespace) -> Any:
    """Run only the third stage of run-all: write the reports from the trade table."""
    return end_to_end.write_reports(spark, args.folder)


@_register_command("merge", "log", "store")
def _merge(spark: SparkSession, args: Namespace) -> Any:
    """Clean an additional capture and merge its new trades into the trade table."""
    require_disjoint_paths(spark, args.log, args.store)
    return maintenance.merge_capture(
        materialize(read_raw_log(spark, args.log)), args.store
    )


@_register_command("candles", "store", "output", "--capture")
def _candles(spark: SparkSession, args: Namespace) -> Any:
    """Build the candle table from the trade table, or upsert candles from a capture."""
    require_disjoint_paths(spark, args.store, args.output)
    trades = store.read_store_by_day(spark, args.store)
    if args.capture:
        maintenance.upsert_candles(
            materialize(read_raw_log(spark, args.capture)), trades, args.output
        )
    else:
        maintenance.write_candle_table(trades, args.output)
    return (
        maintenance.read_candle_table(spark, args.output)
        .groupBy("status")
        .count()
        .orderBy("status")
    )


@_register_command("partition", "store", "output", "--day")
def _partition(spark: SparkSession, args: Namespace) -> Any:
    """Write a copy of the trade table partitioned by day."""
    require_disjoint_paths(spark, args.store, args.output)
    trades = store.read_store_by_day(spark, args.store)
    if args.day:
        store.replace_day(trades, args.output, args.day)
    else:
        store.write_store(trades, args.output, by_day=True)
    return maintenance.build_daily_manifest(spark, args.output).orderBy(
        "trade_date", "symbol"
    )


@_register_command("retire", "store", "candle_archive", "cutoff", "output")
def _retire(spark: SparkSession, args: Namespace) -> Any:
    """Archive trades before the cutoff date as candles, and write the remaining trades to the output table."""
    return retention.archive_trades(
        spark, args.store, args.candle_archive, args.cutoff, args.output
    )


@_register_command("compact", "table")
def _compact(spark: SparkSession, args: Namespace) -> Any:
    """Compact the completed batch folders of a streaming table, and list those that can now be deleted."""
    return BatchTable(args.table).compact(spark)


@_register_command("load", "log", "output")
def _load(spark: SparkSession, args: Namespace) -> Any:
    """Incrementally load new log files, and show the ledger of loaded files."""
    runner.run_available_now(loader.load_log_files(spark, args.log, args.output))
    return loader.read_ledger(spark, args.output).orderBy(
        "run_no", "file_name", ascending=False
    )


@_register_command("stream", "job", "inbox", "output", "--once", "--interval")
def _stream(spark: SparkSession, args: Namespace) -> Any:
    """Run a streaming job, and show its output table when it stops."""
    require_disjoint_paths(spark, args.inbox, args.output)
    schema, build_job, read_output = STREAM_JOBS[args.job]
    _run_stream(
        build_job(feeds.stream_table(spark, args.inbox, schema), args.output), args
    )
    return read_output(spark, args.output)


@_register_command("sketch", "log", "sketches")
def _sketch(spark: SparkSession, args: Namespace) -> Any:
    """Write a cardinality sketch of the log's trade IDs for each symbol and day."""
    require_disjoint_paths(spark, args.log, args.sketches)
    sketches_df = publish(
        sketches.build_daily_id_sketches(read_raw_log(spark, args.log)), args.sketches
    )
    return sketches.estimate_distinct_per_day(sketches_df).orderBy(
        "trade_date", "symbol"
    )


@_register_command("count-distinct", "sketches", "--first-day", "--last-day")
def _count_distinct(spark: SparkSession, args: Namespace) -> Any:
    """Estimate the distinct trade count per symbol over a date range, using only the sketches."""
    require_input(spark, args.sketches, "sketch table")
    sketches_df = spark.read.parquet(args.sketches)
    return sketches.estimate_distinct_over_days(
        sketches_df, args.first_day, args.last_day
    ).orderBy("symbol")


@_register_command("train", "model", "store", "model_folder")
def _train(spark: SparkSession, args: Namespace) -> Any:
    """Train a model on the trade table, save it in a new folder and show the evaluation results."""
    require_disjoint_paths(spark, args.store, args.model_folder)
    if exists(spark, args.model_folder):
        raise UnsafeSetupError(f"a model needs a new folder: {args.model_folder}")
    train_model, _ = MODELS[args.model]
    return train_model(store.read_store(spark, args.store), args.model_folder)


@_register_command("score", "model", "store", "model_folder", "output")
def _score(spark: SparkSession, args: Namespace) -> Any:
    """Apply a saved model to a trade table."""
    require_input(spark, args.model_folder, "model")
    for input_path in (args.store, args.model_folder):
        require_disjoint_paths(spark, input_path, args.output)
    _, apply_model = MODELS[args.model]
    return publish(
        apply_model(store.read_store(spark, args.store), args.model_folder), args.output
    )


@_register_command("backtest", "store", "output", "--fast", "--slow", "--fee")
def _backtest(spark: SparkSession, args: Namespace) -> Any:
    """Backtest moving-average crossovers, write every simulated order and show the results."""
    require_disjoint_paths(spark, args.store, args.output)
    report = backtest.backtest_crossovers(
        store.read_store(spark, args.store), args.fast, args.slow, args.fee
    )
    publish(report.orders, args.output)
    return report.results.orderBy("symbol", "fast_span", "slow_span")


@_register_command("query", "name", "archive", "--output")
def _query(spark: SparkSession, args: Namespace) -> Any:
    """Run a named query over an archive."""
    query = plans.catalog()[args.name]
    if not args.output:
        return query(spark, args.archive)
    for table in TABLES:
        require_disjoint_paths(spark, get_table_path(args.archive, table), args.output)
    return publish(query(spark, args.archive), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapeline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _print_result(result: Any, max_rows: int) -> None:
    """Print a DataFrame, or recursively print a report of scalars, DataFrames and nested reports."""
    if isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
        return
    for name, value in (result if isinstance(result, dict) else vars(result)).items():
        if isinstance(value, DataFrame | dict) or dataclasses.is_dataclass(value):
            print(f"\n[{name}]")
            _print_result(value, max_rows)
        else:
            print(f"{name}: {value}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in plans.catalog().items():
            print(f"{name}: {query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tapeline").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    try:
        with scratch_scope():
            _print_result(
                handler(
                    SparkSession.getActiveSession() or build_session(args.master), args
                ),
                args.rows,
            )
    except TapelineError as error:
        print(f"tapeline: {error}", file=sys.stderr)
        return 1
    return 0
