"""Incrementally aggregate the trades that follow large trades, however late either side arrives.

A stream-stream join would pair every large trade with every follow-up trade, and needs a watermark that drops
late data. This job instead appends to three tables: `leaders` holds the large trades, `flow` the trade flow per
timestamp, and `counts` the follow-up totals per large-trade timestamp. Each batch recomputes only the minutes
with new trades and the minute before each. The latest count for a timestamp supersedes earlier ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, inline, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from tapeline.functions.times import (
    HOUR,
    MINUTE,
    bucket_number,
    bucket_start,
    shift_time,
)
from tapeline.functions.trades import notional
from tapeline.operators.execution import (
    aggregate_followup_flow,
    aggregate_flow_by_timestamp,
)
from tapeline.operators.joins import join_lookup
from tapeline.scratch import cached
from tapeline.sources.batch_table import BatchTable, read_batches, read_partitions
from tapeline.sources.filesystem import join_path
from tapeline.streaming.runner import for_each_batch

LARGE_NOTIONAL = 10_000

_LEADER_SCHEMA = "trade_id long, symbol string, timestamp timestamp, notional double"
_COUNT_SCHEMA = "symbol string, timestamp timestamp, followers long, buy_qty double, sell_qty double, counted_in long"
_SUM_COLUMNS = ("followers", "buy_qty", "sell_qty")


def _get_minutes_to_read(batch_df: DataFrame) -> DataFrame:
    """Return the minutes with stale counts, plus the minute after each, which holds some of its follow-up trades."""
    traded_minutes = batch_df.select(
        "symbol", bucket_start("timestamp", MINUTE).alias("minute")
    ).distinct()
    adjacent_minutes = [
        struct(
            shift_time("minute", offset * MINUTE).alias("minute"),
            lit(offset <= 0).alias("is_stale"),
        )
        for offset in (-1, 0, 1)
    ]
    return (
        traded_minutes.select("symbol", inline(array(*adjacent_minutes)))
        .groupBy("symbol", "minute")
        .agg(bool_or("is_stale").alias("is_stale"))
    )


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    latest_values = [
        max_by(name, "counted_in").alias(name) for name in (*_SUM_COLUMNS, "counted_in")
    ]
    return counts.groupBy("symbol", "timestamp").agg(*latest_values)


def large_trade_followups(
    trades: DataFrame, folder: str, min_notional: float = LARGE_NOTIONAL
) -> DataStreamWriter:
    """Build a job over clean trades that aggregates same-symbol trades in the 60 seconds after each large trade."""
    is_large = notional() >= min_notional
    leaders_table = BatchTable(join_path(folder, "leaders"))
    flow_table = BatchTable(join_path(folder, "flow"), within="hour")
    counts_table = BatchTable(join_path(folder, "counts"), reduce=_get_latest_counts)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        large_trades = batch_df.filter(is_large).select(
            "trade_id", "symbol", "timestamp", notional().alias("notional")
        )
        leaders_table.append(large_trades, batch_id)
        new_flow = aggregate_flow_by_timestamp(batch_df, is_large)
        flow_table.append(
            new_flow.withColumn("hour", bucket_number("timestamp", HOUR)), batch_id
        )

        with cached(_get_minutes_to_read(batch_df)) as minutes:
            partitions = {
                f"hour={row[0]}"
                for row in minutes.select(bucket_number("minute", HOUR))
                .distinct()
                .collect()
            }
            affected_flow = (
                read_partitions(
                    batch_df.sparkSession,
                    flow_table.folder,
                    new_flow.schema,
                    partitions,
                )
                .withColumn("minute", bucket_start("timestamp", MINUTE))
                .join(minutes, ["symbol", "minute"])
                .withColumn("leads", col("leads") & col("is_stale"))
            )
            new_counts = aggregate_followup_flow(affected_flow, MINUTE).withColumn(
                "counted_in", lit(batch_id).cast("long")
            )
            counts_table.append(new_counts, batch_id)

    return for_each_batch(trades, folder, process_batch)


def read_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Read the large trades with their latest `followers`, `buy_qty` and `sell_qty` totals."""
    leaders = read_batches(spark, join_path(folder, "leaders"), _LEADER_SCHEMA)
    counts = _get_latest_counts(
        read_batches(spark, join_path(folder, "counts"), _COUNT_SCHEMA)
    )
    return join_lookup(leaders, counts, ["symbol", "timestamp"]).select(
        *leaders.columns, *_SUM_COLUMNS
    )
