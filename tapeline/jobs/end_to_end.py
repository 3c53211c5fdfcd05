"""End-to-end pipeline from feed messages to reports, in three stages that can also run independently.

The stages write `raw_log`, `stored_trades.parquet` and `reports` to a shared folder. Only the log is incremental; the
other outputs are fully rebuilt from it, so a run interrupted at any stage can be recovered by rerunning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs.cleaning import CleaningReport, clean_log
from tapeline.jobs.conversion import StoreReport, store_and_verify
from tapeline.operators import reports
from tapeline.operators.candles import CANDLE_KEYS, minute_candles
from tapeline.scratch import materialize
from tapeline.sources.archive import stored_trades, get_table_path
from tapeline.sources.feeds import stream_feeds
from tapeline.sources.filesystem import join_path, require_disjoint_paths
from tapeline.sources.outputs import publish
from tapeline.streaming.collector import Collector
from tapeline.streaming.runner import run_available_now

_LOG = "raw_log"


@dataclass(frozen=True)
class RebuildReport:
    """The results of cleaning the log and rebuilding the trade table."""

    cleaning: CleaningReport
    store: StoreReport


@dataclass(frozen=True)
class WrittenReports:
    """The published reports derived from the trade table."""

    turnover: DataFrame
    side_balance: DataFrame
    candles: DataFrame


@dataclass(frozen=True)
class PipelineReport:
    """The results of all three stages."""

    trades_collected: int
    rebuild: RebuildReport
    reports: WrittenReports


def ingest_new_trades(
    spark: SparkSession, feed_folders: Sequence[str], folder: str, as_text: bool = False
) -> int:
    """Append trades that have arrived since the last run to the raw log, and return the number written."""
    for feed_folder in feed_folders:
        require_disjoint_paths(spark, feed_folder, folder)
    collector = Collector(join_path(folder, _LOG))
    run_available_now(collector.job(stream_feeds(spark, feed_folders, as_text)))
    return collector.trades_written


def rebuild_store(spark: SparkSession, folder: str) -> RebuildReport:
    """Clean the full log, overwrite the trade table with the result, and verify it."""
    trades, cleaning_report = clean_log(spark, join_path(folder, _LOG))
    return RebuildReport(
        cleaning_report,
        store_and_verify(trades, get_table_path(folder, "stored_trades")),
    )


def write_reports(spark: SparkSession, folder: str) -> WrittenReports:
    """Recompute and overwrite the turnover, side balance and minute candle reports from the trade table."""
    trades = stored_trades(spark, folder)
    subtotals_df = materialize(reports.compute_shared_subtotals(trades))
    report_dfs = {
        "turnover": reports.turnover(subtotals_df, summed=True),
        "side_balance": reports.side_balance(subtotals_df, summed=True),
        "candles": minute_candles(trades).orderBy(*CANDLE_KEYS),
    }
    return WrittenReports(
        **{
            name: publish(df, join_path(folder, "reports", name))
            for name, df in report_dfs.items()
        }
    )


def run_pipeline(
    spark: SparkSession, feed_folders: Sequence[str], folder: str, as_text: bool = False
) -> PipelineReport:
    """Run the ingest, rebuild and report stages in order."""
    ingested_count = ingest_new_trades(spark, feed_folders, folder, as_text)
    rebuild_report = rebuild_store(spark, folder)
    return PipelineReport(ingested_count, rebuild_report, write_reports(spark, folder))
