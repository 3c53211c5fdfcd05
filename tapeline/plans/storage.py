"""Writing, validating and updating stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapeline.functions.times import utc_date
from tapeline.jobs import conversion, maintenance, retention
from tapeline.operators.candles import CANDLE_VALUES
from tapeline.scratch import allocate_scratch_folder, short_lived_folder
from tapeline.sources import store
from tapeline.sources.archive import (
    raw_trades,
    read_table,
    stored_trades,
    get_table_path,
)
from tapeline.sources.replay import restore_export


def convert_clean_log_to_parquet(spark: SparkSession, archive: str) -> DataFrame:
    """Convert the clean export to Parquet and return the verified table."""
    store_folder = allocate_scratch_folder(spark, "store")
    with short_lived_folder(spark, "export") as export_folder:
        restore_export(read_table(spark, archive, "clean_log_lines"), export_folder)
        conversion.convert_export(spark, export_folder, store_folder)
    return store.read_store(spark, store_folder)


def verify_store_roundtrip(spark: SparkSession, archive: str) -> DataFrame:
    """Check whether stored trades round-trip losslessly through JSON Lines and back to Parquet."""
    return conversion.verify_roundtrip(
        stored_trades(spark, archive), allocate_scratch_folder(spark, "roundtrip")
    )


def storage_footprint(spark: SparkSession, archive: str) -> DataFrame:
    """Measure the size of the stored trades as JSON Lines and as Parquet."""
    return conversion.measure_footprint(
        stored_trades(spark, archive), allocate_scratch_folder(spark, "footprint")
    )


def merge_capture_into_store(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the raw log into a copy of the store and return each trade with its origin."""
    store_folder = allocate_scratch_folder(spark, "store")
    store.write_store(stored_trades(spark, archive), store_folder)
    maintenance.merge_capture(raw_trades(spark, archive), store_folder)
    return store.read_store_with_origin(spark, store_folder)


def upsert_late_candles(spark: SparkSession, archive: str) -> DataFrame:
    """Build the store's candle table, upsert candles for the raw log's new and late trades, and return it."""
    trades = stored_trades(spark, archive)
    candle_folder = allocate_scratch_folder(spark, "candles")
    maintenance.write_candle_table(trades, candle_folder)
    maintenance.upsert_candles(raw_trades(spark, archive), trades, candle_folder)
    return maintenance.read_candle_table(spark, candle_folder)


def partition_store_by_day(spark: SparkSession, archive: str) -> DataFrame:
    """Write a copy of the store partitioned by day, overwrite the latest partition, and return the manifest."""
    trades = stored_trades(spark, archive)
    store_folder = allocate_scratch_folder(spark, "store")
    store.write_store(trades, store_folder, by_day=True)
    if latest_day := trades.agg(utc_date(F.max("timestamp"))).first()[0]:
        store.replace_day(trades, store_folder, latest_day)
    return maintenance.build_daily_manifest(spark, store_folder)


def retire_old_trades(
    spark: SparkSession, archive: str, cutoff: date = date(2025, 3, 2)
) -> DataFrame:
    """Roll up trades before the cutoff date into candles and union them with the retained trades."""
    candle_folder = allocate_scratch_folder(spark, "candles")
    store_folder = allocate_scratch_folder(spark, "store")
    retention.archive_trades(
        spark,
        get_table_path(archive, "stored_trades"),
        candle_folder,
        cutoff,
        store_folder,
    )
    candles = retention.read_candle_archive(spark, candle_folder).withColumns(
        {"tier": lit("candle"), "start_time": col("minute")}
    )
    trades = store.read_store(spark, store_folder).withColumns(
        {
            "tier": lit("trade"),
            "start_time": col("timestamp"),
            "volume": col("quantity"),
            "trades": lit(1),
        }
        | dict.fromkeys(("open", "high", "low", "close"), col("price"))
    )
    history = candles.unionByName(trades, allowMissingColumns=True)
    return history.select("tier", "symbol", "start_time", "trade_id", *CANDLE_VALUES)
