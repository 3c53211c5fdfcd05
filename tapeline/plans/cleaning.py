"""Queries for profiling and cleaning the raw log."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs.cleaning import export_clean_log
from tapeline.jobs.inspection import profile_log, quarantine_trades
from tapeline.operators import cleaning, profiling, reports
from tapeline.scratch import allocate_scratch_folder, short_lived_folder
from tapeline.sources.archive import raw_trades
from tapeline.sources.clean_export import read_export
from tapeline.sources.replay import restore_raw_log


def profile_raw_log(spark: SparkSession, archive: str) -> DataFrame:
    """Return the data type, null count and summary statistics of each raw log column, before cleaning."""
    with short_lived_folder(spark, "raw-log") as log_folder:
        restore_raw_log(raw_trades(spark, archive), log_folder)
        return profile_log(spark, log_folder).columns


def clean_raw_log(spark: SparkSession, archive: str) -> DataFrame:
    """Run the cleaning job on the raw log and return the exported trades."""
    export_folder = allocate_scratch_folder(spark, "export")
    with short_lived_folder(spark, "raw-log") as log_folder:
        restore_raw_log(raw_trades(spark, archive), log_folder)
        export_clean_log(spark, log_folder, export_folder)
    return read_export(spark, export_folder)


def clean_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Clean the archived raw trades directly, without a round trip through text files."""
    return cleaning.clean_trades(raw_trades(spark, archive))


def symbol_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count the trades per symbol after cleaning."""
    return reports.count_trades_by_symbol(clean_trades(spark, archive))


def dedup_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate by trade ID, returning the first raw record and its occurrence count."""
    return cleaning.deduplicate_trades(raw_trades(spark, archive))


def dedup_by_symbol_and_id(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate by symbol and trade ID, keeping the first record and flagging it if its duplicates conflict."""
    return cleaning.flag_conflicts(raw_trades(spark, archive))


def validate_raw_strictly(spark: SparkSession, archive: str) -> DataFrame:
    """Return all unparseable values that would fail strict cleaning, so they can be fixed in a single pass."""
    return cleaning.find_unparseable_values(raw_trades(spark, archive))


def cleaning_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count the rows removed by each cleaning step and the nulls in each field."""
    return cleaning.build_cleaning_audit(
        cleaning.parse_fields(dedup_trades(spark, archive))
    )


def quarantine_rejected_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine all records rejected by cleaning and return them with their rejection reasons."""
    return quarantine_trades(
        raw_trades(spark, archive), allocate_scratch_folder(spark, "quarantine")
    )


def preview_first_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first five raw records and the five earliest clean trades."""
    return profiling.preview_log(raw_trades(spark, archive))


def recoverable_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Return trades dropped by cleaning that can be recovered from a valid record in the raw log."""
    return cleaning.find_recoverable_trades(raw_trades(spark, archive))
