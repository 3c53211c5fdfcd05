"""Readers for the archive, a folder with one Parquet table (`<name>.parquet`) per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from tapeline import schemas
from tapeline.session import configure
from tapeline.sources.filesystem import join_path, require_input

TABLES = {
    "subscriptions": schemas.SUBSCRIPTION,
    "feed_messages": schemas.FEED_MESSAGE,
    "raw_log_lines": schemas.RAW_LOG_LINE,
    "raw_trades": schemas.SEQUENCED_RAW_TRADE,
    "clean_log_lines": schemas.CLEAN_LOG_LINE,
    "stored_trades": schemas.TRADE,
}


def get_table_path(archive: str, table_name: str) -> str:
    """Return the path of an archived table, which may be a single file or a folder of files."""
    return join_path(archive, f"{table_name}.parquet")


def read_table(spark: SparkSession, archive: str, table_name: str) -> DataFrame:
    """Read an archived table with its declared schema, avoiding schema inference from the file footers."""
    path = get_table_path(archive, table_name)
    schema = TABLES[table_name]
    require_input(spark, path, f"table {table_name}")
    return (
        configure(spark).read.schema(schema).parquet(path).select(*schema.fieldNames())
    )


def stored_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Read the cleaned trades: no nulls, unique IDs, positive prices and quantities, millisecond timestamps."""
    return read_table(spark, archive, "stored_trades")


def raw_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Read the raw log records with their arrival sequence numbers."""
    return read_table(spark, archive, "raw_trades")


def feed_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Read the unprocessed feed messages."""
    return read_table(spark, archive, "feed_messages")
