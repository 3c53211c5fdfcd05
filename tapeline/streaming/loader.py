"""Incremental, exactly-once ingestion of completed log files into Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tapeline.schemas import TRADE_FIELDS
from tapeline.scratch import cached
from tapeline.sources.batch_table import (
    BATCH,
    BatchTable,
    format_batch_label,
    read_batches,
)
from tapeline.sources.filesystem import (
    join_path,
    exists,
    make_folder,
    require_disjoint_paths,
)
from tapeline.sources.raw_log import check_lines, is_malformed, stream_log_lines
from tapeline.streaming.runner import for_each_batch

_LEDGER_SCHEMA = "file_name string, run_no int, line_count long, blank_lines long, loaded_rows long, rejected_lines long"


def load_log_files(
    spark: SparkSession, log_folder: str, folder: str
) -> DataStreamWriter:
    """Build a job that routes the lines of new log files to the `trades` and `quarantine` tables under `folder`.

    The `ledger` table is written last, with one row per file. Its `run_no` counts only runs that found new files.
    """
    require_disjoint_paths(spark, log_folder, folder)
    trades_table, quarantine_table, ledger_table = (
        BatchTable(join_path(folder, name))
        for name in ("trades", "quarantine", "ledger")
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            check_lines(batch_df).withColumn("line", when(is_malformed(), col("line")))
        ) as lines:
            trades = lines.filter(col("status") == "ok").select(
                "file_name", *TRADE_FIELDS
            )
            trades_table.append(trades, batch_id)
            quarantine_table.append(
                lines.filter(is_malformed()).select("file_name", "status", "line"),
                batch_id,
            )

            batch_path = join_path(
                trades_table.folder, f"{BATCH}={format_batch_label(batch_id)}"
            )
            if exists(spark, batch_path):
                trades = batch_df.sparkSession.read.schema(trades.schema).parquet(
                    batch_path
                )
            ledger_table.append(
                _build_ledger_entries(lines, trades, batch_id + 1), batch_id
            )

    job = for_each_batch(stream_log_lines(spark, log_folder), folder, load_batch)
    make_folder(spark, join_path(folder, "ledger"))
    return job


def _build_ledger_entries(
    lines: DataFrame, loaded_trades: DataFrame, run_no: int
) -> DataFrame:
    return (
        lines.groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(col("status") == "blank").alias("blank_lines"),
            count_if(is_malformed()).alias("rejected_lines"),
        )
        .join(
            loaded_trades.groupBy("file_name").agg(count("*").alias("loaded_rows")),
            "file_name",
            "left",
        )
        .fillna({"loaded_rows": 0})
        .withColumn("run_no", lit(run_no))
    )


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger written by `load_log_files`: each file's run number and line counts by outcome."""
    return read_batches(spark, join_path(folder, "ledger"), _LEDGER_SCHEMA)
