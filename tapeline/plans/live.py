"""Queries that return streaming job output after replaying the archive in micro-batches, with restarts."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tapeline.schemas import TRADE, TRADE_FIELDS
from tapeline.scratch import allocate_scratch_folder
from tapeline.sources.archive import read_table
from tapeline.sources.batch_table import BatchTable, is_compacted, read_batches
from tapeline.sources.store import read_store
from tapeline.streaming import alerts, cleaner, followups, live_tables, sessions
from tapeline.streaming.runner import for_each_batch, replay, replay_live

_ARRIVAL_ORDER_COLUMNS = {
    "feed_messages": "message_seq",
    "raw_trades": "arrival_seq",
    "stored_trades": "collected_at",
}


def _replay_table(
    spark: SparkSession,
    archive: str,
    table: str,
    job: Callable[[DataFrame, str], DataStreamWriter],
) -> str:
    """Replay an archived table through a streaming job and return the job's output folder."""
    output_folder = allocate_scratch_folder(spark, job.__name__)
    replay(
        read_table(spark, archive, table),
        _ARRIVAL_ORDER_COLUMNS[table],
        lambda stream: job(stream, output_folder),
    )
    return output_folder


def stream_clean_to_store(spark: SparkSession, archive: str) -> DataFrame:
    """Clean the feed message stream and return the resulting trade table."""
    return read_store(
        spark, _replay_table(spark, archive, "feed_messages", cleaner.clean_to_store)
    )


def stream_live_candles(spark: SparkSession, archive: str) -> DataFrame:
    """Return one-minute candles updated incrementally from the raw trade stream, including late-arriving trades."""
    return live_tables.read_live_candles(
        spark, _replay_table(spark, archive, "raw_trades", live_tables.live_candles)
    )


def stream_symbol_ticker(spark: SparkSession, archive: str) -> DataFrame:
    """Return the live ticker table with each symbol's last price, price range and totals."""
    return live_tables.read_ticker_board(
        spark, _replay_table(spark, archive, "raw_trades", live_tables.ticker_board)
    )


def stream_sliding_side_balance(spark: SparkSession, archive: str) -> DataFrame:
    """Return the live buy/sell balance over five-minute windows with a one-minute slide."""
    output_folder = _replay_table(
        spark, archive, "stored_trades", live_tables.sliding_balance
    )
    return live_tables.read_sliding_balance(spark, output_folder)


def stream_feed_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize each feed's messages, starting a new session after a gap of more than five minutes."""
    return sessions.read_sessions(
        spark, _replay_table(spark, archive, "feed_messages", sessions.track_sessions)
    )


def stream_price_jump_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return alerts for prices that differ by more than 1% from the previously received price."""
    return alerts.read_price_jump_alerts(
        spark, _replay_table(spark, archive, "raw_trades", alerts.price_jump_alerts)
    )


def stream_late_trades(spark: SparkSession, archive: str) -> DataFrame:
    """Return trades that arrived more than one minute behind their symbol's latest event time."""
    return alerts.read_late_trades(
        spark, _replay_table(spark, archive, "raw_trades", alerts.route_late_trades)
    )


def stream_large_trade_followups(spark: SparkSession, archive: str) -> DataFrame:
    """Return each trade of $10,000 or more with the trading activity in the following minute."""
    output_folder = _replay_table(
        spark, archive, "stored_trades", followups.large_trade_followups
    )
    return followups.read_followups(spark, output_folder)


def compact_batch_folders(spark: SparkSession, archive: str) -> DataFrame:
    """Compact a trade table twice while streaming into it, and return it with rows in compacted folders flagged."""
    table = BatchTable(allocate_scratch_folder(spark, "store"), grace=timedelta(0))

    def build_writer(trades: DataFrame) -> DataStreamWriter:
        return for_each_batch(trades, table.folder, table.append)

    for batch_count in replay_live(
        read_table(spark, archive, "stored_trades"),
        "collected_at",
        build_writer,
        parts=5,
    ):
        if batch_count in (3, 4):
            table.compact(spark)
    columns = sorted(TRADE_FIELDS, key=lambda name: name != "trade_id")
    return read_batches(spark, table.folder, TRADE).select(
        *columns, is_compacted().alias("compacted")
    )
