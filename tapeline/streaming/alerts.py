"""Streaming jobs that detect price jumps and late trades by comparing each row with earlier rows for its symbol.

A stateful function keyed by symbol would send a hot symbol's entire batch to one task. To avoid that skew, these
jobs run a sliced window over the batch and persist one value per symbol in a small state table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tapeline.functions.columns import as_column
from tapeline.functions.parsing import parse_epoch_millis
from tapeline.functions.times import MINUTE
from tapeline.operators.ordered import (
    Running,
    make_sequence_slicer,
    add_running_aggregates,
)
from tapeline.schemas import SEQUENCED_RAW_TRADE
from tapeline.scratch import cached
from tapeline.sources.batch_table import BatchTable, read_batches
from tapeline.sources.filesystem import join_path, make_folder
from tapeline.streaming.cleaner import for_each_clean_batch
from tapeline.streaming.runner import for_each_batch

_MIN_LONG = -(2**63)
_BASE_SCHEMA = "arrival_seq long, symbol string, trade_id long, timestamp timestamp"
_JUMP_SCHEMA = f"{_BASE_SCHEMA}, price double, previous_price double, change double"
_LATE_SCHEMA = f"{_BASE_SCHEMA}, newest_time timestamp, lateness_ms long"


def _with_running_state(
    batch_df: DataFrame, running_agg: Running, folder: str, batch_id: int
) -> DataFrame:
    """Add `remembered`: the value of `running_agg` over the symbol's preceding rows in this and all earlier batches.

    State writes alternate between two folders, so a retried batch reads the same input state.
    """
    spark = batch_df.sparkSession
    read_path, write_path = (
        join_path(folder, "_memory", str(version % 2))
        for version in (batch_id - 1, batch_id)
    )
    rows = batch_df.withColumn("remembered", as_column(running_agg.value))
    make_folder(spark, read_path)
    state = spark.read.schema(rows.select("symbol", "remembered").schema).parquet(
        read_path
    )
    state = state.withColumns({"arrival_seq": lit(_MIN_LONG), "is_memory": lit(True)})
    combined = rows.unionByName(state, allowMissingColumns=True)

    state_agg = running_agg.unordered("remembered", col("arrival_seq")).alias(
        "remembered"
    )
    combined.groupBy("symbol").agg(state_agg).write.parquet(
        write_path, mode="overwrite"
    )

    preceding_agg = Running(running_agg.kind, "remembered").before()
    combined = add_running_aggregates(
        combined,
        ["symbol"],
        ["arrival_seq"],
        make_sequence_slicer("arrival_seq"),
        remembered=preceding_agg,
    )
    return combined.filter(isnull("is_memory")).drop("is_memory")


def price_jump_alerts(
    raw: DataFrame, folder: str, threshold: float = 0.01
) -> DataStreamWriter:
    """Build a job that records clean trades whose relative change from the symbol's prior price exceeds `threshold`."""
    table = BatchTable(folder)

    def write_alerts(trades: DataFrame, batch_id: int) -> None:
        with cached(
            trades.select("arrival_seq", "symbol", "trade_id", "timestamp", "price")
        ) as prices:
            jumps = (
                _with_running_state(prices, Running("last", "price"), folder, batch_id)
                .withColumnRenamed("remembered", "previous_price")
                .withColumn("change", col("price") / col("previous_price") - 1)
                .filter(F.abs("change") > threshold)
            )
            table.append(jumps, batch_id)

    return for_each_clean_batch(raw, folder, write_alerts)


def read_price_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts that `price_jump_alerts` has written so far."""
    return read_batches(spark, folder, _JUMP_SCHEMA)


def route_late_trades(
    raw: DataFrame, folder: str, tolerance: timedelta = MINUTE
) -> DataStreamWriter:
    """Build a job that routes raw trades to the `late` and `main` tables under `folder`.

    A row is late if its event time is more than `tolerance` behind the maximum previously seen for its symbol.
    Rows without a symbol or a parseable timestamp are never late and go to `main`.
    """
    late_table = BatchTable(join_path(folder, "late"))
    main_table = BatchTable(join_path(folder, "main"))

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_time = when(isnotnull("symbol"), parse_epoch_millis("timestamp"))
        with_lateness = _with_running_state(
            batch_df, Running("max", event_time), folder, batch_id
        ).withColumns(
            {
                "newest_time": col("remembered"),
                "lateness_ms": unix_millis("remembered") - unix_millis(event_time),
            }
        )
        is_late = coalesce(
            col("lateness_ms") > tolerance // timedelta(milliseconds=1), lit(False)
        )
        with cached(with_lateness.drop("remembered")) as rows:
            late_table.append(
                rows.filter(is_late).withColumn("timestamp", event_time), batch_id
            )
            main_table.append(rows.filter(~is_late).select(*batch_df.columns), batch_id)

    return for_each_batch(raw, folder, route_batch)


def read_late_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows that `route_late_trades` classified as late, with their lateness."""
    return read_batches(spark, join_path(folder, "late"), _LATE_SCHEMA)


def read_on_time_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unmodified raw rows that `route_late_trades` routed to `main`."""
    return read_batches(spark, join_path(folder, "main"), SEQUENCED_RAW_TRADE)
