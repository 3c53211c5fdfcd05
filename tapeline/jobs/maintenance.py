"""Incrementally update stored tables from later, overlapping captures. All jobs are idempotent."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftright,
    struct,
    when,
)

from tapeline.functions.times import MINUTE, bucket_start, utc_date
from tapeline.operators.candles import (
    CANDLE_KEYS,
    CANDLE_VALUES,
    merge_partial_candles,
    minute_candles,
    minute_parts,
)
from tapeline.operators.cleaning import clean_trades
from tapeline.operators.joins import join_lookup
from tapeline.scratch import materialize
from tapeline.sources.filesystem import join_path, make_folder, require_input
from tapeline.sources.outputs import create_overwrite_writer
from tapeline.sources.revisable import RevisableTable
from tapeline.sources.store import (
    DAY_COLUMN,
    append_to_store,
    filter_by_days,
    read_store,
    read_store_by_day,
)

log = logging.getLogger(__name__)

_ID_STRETCH_BITS = 12
_CANDLE_SCHEMA = (
    "symbol string, minute timestamp, open double, high double, low double, close double, "
    "volume double, trades long, status string, day date"
)


@dataclass(frozen=True)
class MergeReport:
    """Counts of a capture's cleaned trades that were inserted or already stored."""

    inserted: int
    already_stored: int


def _get_candidate_stored_ids(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return stored ids in the same id buckets as `incoming`. A capture spans few buckets of a large store."""
    bucket = shiftright("trade_id", _ID_STRETCH_BITS).alias("stretch")
    candidates = join_lookup(
        stored.select("trade_id", bucket),
        incoming.select(bucket).distinct(),
        ["stretch"],
        "semi",
    )
    return candidates.select("trade_id")


def merge_capture(raw_trades: DataFrame, store_folder: str) -> MergeReport:
    """Clean a capture and append the trades whose id is not yet stored, with origin `capture`.

    Stored trades always take precedence and their files are never rewritten. Trades appended by an interrupted
    run count as already stored on retry.
    """
    stored_ids = _get_candidate_stored_ids(
        raw_trades, read_store(raw_trades.sparkSession, store_folder)
    ).distinct()
    flagged = clean_trades(raw_trades).join(
        stored_ids.withColumn("is_stored", lit(True)), "trade_id", "left"
    )
    trades = materialize(flagged.fillna({"is_stored": False}))
    report = MergeReport(
        *trades.agg(count_if(~col("is_stored")), count_if("is_stored")).first()
    )
    if report.inserted:
        append_to_store(
            trades.filter(~col("is_stored")), store_folder, origin="capture"
        )
    log.info("merged a capture into %s: %s", store_folder, report)
    return report


def _candle_table(folder: str) -> RevisableTable:
    return RevisableTable(folder, _CANDLE_SCHEMA, "day")


def write_candle_table(trades: DataFrame, folder: str) -> None:
    """Overwrite the one-minute candle table in `folder`, partitioned by day."""
    candles = minute_candles(trades).withColumns(
        {"status": lit("unchanged"), "day": utc_date("minute")}
    )
    create_overwrite_writer(candles.hint("rebalance", "day"), folder).parquet(
        folder, partitionBy="day"
    )


def read_candle_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the candle table. `status` shows whether upserts `inserted` a candle, `updated` it or left it `unchanged`."""
    return _candle_table(folder).read(spark).drop("day")


def upsert_candles(raw_trades: DataFrame, stored: DataFrame, folder: str) -> None:
    """Upsert a capture's cleaned trades into the candle table built from the `stored` trades.

    Trades missing from the store are deduplicated and saved in a sidecar table. Every affected minute is then
    recomputed rather than incremented. Repeated or overlapping captures are therefore not double-counted, and the
    result is the same whether or not the capture has already been merged into the store.
    """
    spark = raw_trades.sparkSession
    sidecar_folder = join_path(folder, "_captures", "trades")
    require_input(spark, folder, "candle table")
    make_folder(spark, sidecar_folder)
    cleaned = materialize(clean_trades(raw_trades))
    sidecar = read_store(spark, sidecar_folder).withColumn("is_new", lit(False))
    incoming = cleaned.join(sidecar, "trade_id", "anti").withColumn("is_new", lit(True))
    stored_ids = _get_candidate_stored_ids(
        cleaned.select("trade_id").union(sidecar.select("trade_id")), stored
    )
    unstored = materialize(
        incoming.unionByName(sidecar).join(stored_ids, "trade_id", "anti")
    )

    minutes = cleaned.select(
        "symbol", bucket_start("timestamp", MINUTE).alias("minute")
    ).distinct()
    affected_keys = minutes.withColumn("day", utc_date("minute"))

    def recompute_candles(current: DataFrame, days: list[date]) -> DataFrame:
        trades = filter_by_days(stored, days).unionByName(
            filter_by_days(unstored.drop("is_new"), days)
        )
        candles = merge_partial_candles(
            minute_parts(trades).join(affected_keys, list(CANDLE_KEYS), "semi"),
            CANDLE_KEYS,
        )
        return _apply_candle_updates(
            current, candles.select(*CANDLE_KEYS, struct(*CANDLE_VALUES).alias("new"))
        )

    _candle_table(folder).revise(affected_keys, recompute_candles)
    if not (new_trades := unstored.filter("is_new")).isEmpty():
        append_to_store(new_trades, sidecar_folder, origin="capture")


def _apply_candle_updates(current: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Merge the `recomputed` values into the `current` candles and derive each candle's status."""
    status = coalesce("status", lit("inserted"))
    is_updated = (status == "unchanged") & (col("new.trades") != col("trades"))
    return current.join(recomputed, list(CANDLE_KEYS), "full").select(
        *CANDLE_KEYS,
        *[coalesce(f"new.{name}", name).alias(name) for name in CANDLE_VALUES],
        when(is_updated, "updated").otherwise(status).alias("status"),
        utc_date("minute").alias("day"),
    )


def build_daily_manifest(spark: SparkSession, store_folder: str) -> DataFrame:
    """Summarize a day-partitioned store by day and symbol."""
    return (
        read_store_by_day(spark, store_folder)
        .groupBy(DAY_COLUMN, "symbol")
        .agg(
            count("*").alias("trades"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.min("trade_id").alias("min_trade_id"),
            F.max("trade_id").alias("max_trade_id"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
