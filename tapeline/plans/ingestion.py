"""Queries for ingesting trades from feeds, archived messages and raw log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeline.jobs.end_to_end import run_pipeline
from tapeline.jobs.inference import load_inferred
from tapeline.jobs.inspection import check_log_files
from tapeline.operators.json_records import infer_field_types
from tapeline.operators.messages import get_accepted_trades, get_rejected_messages
from tapeline.operators.quantiles import compute_exact_quantiles
from tapeline.schemas import TRADE_FIELDS
from tapeline.scratch import allocate_scratch_folder, short_lived_folder
from tapeline.sources.archive import feed_messages, read_table
from tapeline.sources.filesystem import make_folder
from tapeline.sources.raw_log import read_raw_log
from tapeline.sources.replay import restore_log_files
from tapeline.streaming.collector import Collector
from tapeline.streaming.loader import load_log_files, read_ledger
from tapeline.streaming.runner import run_available_now, replay


def collect_trade_feeds(spark: SparkSession, archive: str) -> DataFrame:
    """Replay all feeds through the collector, with restarts, and return the resulting raw log."""
    collector = Collector(allocate_scratch_folder(spark, "raw-log"))
    replay(feed_messages(spark, archive), "message_seq", collector.job)
    return read_raw_log(spark, collector.log_folder).select(*TRADE_FIELDS)


def normalize_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Parse archived feed messages into raw trades in batch mode, for backfilling a log."""
    return get_accepted_trades(feed_messages(spark, archive))


def rejected_feed_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Return the messages the collector rejects, with reasons that distinguish dropped trades from control messages."""
    return get_rejected_messages(feed_messages(spark, archive))


def feeds_to_reports_end_to_end(spark: SparkSession, archive: str) -> DataFrame:
    """Run the full pipeline (collect, clean, store, report) and return its one-minute candles."""
    with short_lived_folder(spark, "inbox") as input_folder:
        feed_messages(spark, archive).write.parquet(input_folder)
        return run_pipeline(
            spark, [input_folder], allocate_scratch_folder(spark, "chain")
        ).reports.candles


def read_raw_log_files(spark: SparkSession, archive: str) -> DataFrame:
    """Return each non-blank raw log line with its file name, line number, parse status and fields."""
    with short_lived_folder(spark, "raw-log") as log_folder:
        restore_log_files(read_table(spark, archive, "raw_log_lines"), log_folder)
        return check_log_files(
            spark, log_folder, allocate_scratch_folder(spark, "quarantine")
        )


def infer_log_schema(spark: SparkSession, archive: str) -> DataFrame:
    """Return the keys found in the raw log files, with their JSON types and frequencies."""
    return infer_field_types(read_table(spark, archive, "raw_log_lines"), "line")


def load_log_with_inferred_schema(spark: SparkSession, archive: str) -> DataFrame:
    """Load the raw log files with schema inference and return each column's type and statistics."""
    with short_lived_folder(spark, "raw-log") as log_folder:
        restore_log_files(read_table(spark, archive, "raw_log_lines"), log_folder)
        return load_inferred(spark, log_folder).columns


def load_new_log_files(spark: SparkSession, archive: str) -> DataFrame:
    """Return the loader's ledger after three incremental runs: the first half of the files, the rest, and a rerun."""
    lines = read_table(spark, archive, "raw_log_lines")
    file_names = lines.select("file_name").distinct()
    is_first_half = (
        col("file_name")
        <= compute_exact_quantiles(file_names, [], "file_name", {"median": 50})
        .first()
        .median
    )

    output_folder = allocate_scratch_folder(spark, "loaded")
    with short_lived_folder(spark, "raw-log") as log_folder:
        make_folder(spark, log_folder)
        job = load_log_files(spark, log_folder, output_folder)
        for file_filter in (is_first_half, ~is_first_half):
            restore_log_files(lines.filter(file_filter), log_folder)
            run_available_now(job)
        run_available_now(job)
    return read_ledger(spark, output_folder)
