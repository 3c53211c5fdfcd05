"""Sessionize feed messages into periods of activity. Gaps between sessions are outages.

Each batch is sessionized independently and appended. Sessions within the gap threshold are merged on read or
during compaction, so the job is stateless and a late message can still close a gap.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, make_interval, session_window, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tapeline.functions.times import MINUTE, SECOND, to_micros, shift_time
from tapeline.sources.batch_table import BatchTable, read_batches
from tapeline.streaming.runner import for_each_batch

MAX_SESSION_GAP = 5 * MINUTE

_SESSION_SCHEMA = "feed string, session_start timestamp, session_end timestamp, messages long, open_until timestamp"


def sessionize_feeds(
    messages: DataFrame, max_silence: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Group each feed's messages, of any type, into sessions with no gap longer than `max_silence`."""
    return (
        messages.groupBy(
            "feed",
            session_window("received_at", f"{to_micros(max_silence)} microseconds"),
        )
        .agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            count("*").alias("messages"),
        )
        .drop("session_window")
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    open_micros = unix_micros("open_until") - unix_micros("session_start")
    gap_duration = make_interval(
        secs=open_micros.cast("decimal(18,0)") / to_micros(SECOND)
    )
    return (
        sessions.groupBy("feed", session_window("session_start", gap_duration))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.max("open_until").alias("open_until"),
        )
        .drop("session_window")
    )


def track_sessions(
    messages: DataFrame, folder: str, max_silence: timedelta = MAX_SESSION_GAP
) -> DataStreamWriter:
    """Build a job that maintains all feed sessions, including those still open."""
    table = BatchTable(folder, reduce=_merge_sessions)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions = sessionize_feeds(batch_df, max_silence)
        table.append(
            sessions.withColumn("open_until", shift_time("session_end", max_silence)),
            batch_id,
        )

    return for_each_batch(messages.select("feed", "received_at"), folder, append_batch)


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read and merge the sessions written by `track_sessions`."""
    return _merge_sessions(read_batches(spark, folder, _SESSION_SCHEMA)).drop(
        "open_until"
    )
