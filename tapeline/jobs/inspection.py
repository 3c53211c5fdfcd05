"""Profile and validate a raw log before cleaning."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeline.errors import BadDataError
from tapeline.operators.cleaning import get_rejected_trades
from tapeline.operators.profiling import first_rows, profile_columns
from tapeline.schemas import TRADE_FIELDS
from tapeline.scratch import materialize
from tapeline.sources.filesystem import require_disjoint_paths
from tapeline.sources.outputs import publish
from tapeline.sources.raw_log import is_malformed, read_numbered_lines, read_raw_log


@dataclass(frozen=True)
class LogProfile:
    """Row and column counts, a preview and column statistics for a raw log."""

    row_count: int
    column_count: int
    first_rows: DataFrame
    columns: DataFrame


def profile_log(spark: SparkSession, log_folder: str) -> LogProfile:
    """Profile the well-formed records of a log without cleaning them. The log is parsed only once."""
    raw_trades = materialize(read_raw_log(spark, log_folder))
    return LogProfile(
        row_count=raw_trades.count(),
        column_count=len(TRADE_FIELDS),
        first_rows=first_rows(raw_trades, ["arrival_seq"]).select(*TRADE_FIELDS),
        columns=profile_columns(raw_trades.select(*TRADE_FIELDS)),
    )


def check_log_files(
    spark: SparkSession, log_folder: str, quarantine_folder: str, strict: bool = False
) -> DataFrame:
    """Return each non-blank line's position, status and, if the status is `ok`, parsed fields.

    Overwrites the Parquet table in `quarantine_folder` with the malformed lines, including their raw text.
    If there are any and `strict` is set, raises `BadDataError` after the write.
    """
    require_disjoint_paths(spark, log_folder, quarantine_folder)
    lines = read_numbered_lines(spark, log_folder)
    malformed = publish(
        lines.filter(is_malformed()).select("file_name", "line_no", "status", "line"),
        quarantine_folder,
    )
    if strict and (first := malformed.orderBy("file_name", "line_no").first()):
        raise BadDataError(
            f"line {first.line_no} of {first.file_name} is damaged ({first.status}); see {quarantine_folder}"
        )
    return lines.filter(col("status") != "blank").drop("line")


def quarantine_trades(raw_trades: DataFrame, quarantine_folder: str) -> DataFrame:
    """Overwrite the quarantine Parquet table with the raw trades rejected by cleaning, and return it."""
    return publish(get_rejected_trades(raw_trades), quarantine_folder)
