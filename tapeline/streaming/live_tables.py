"""Incrementally maintained aggregate tables: candles, a ticker board and the sliding-window buy/sell balance.

Each batch appends its partial aggregates without reading the table, so its cost is independent of table size. The
partial aggregates are merged on read or during compaction. Late trades are never dropped, and output does not wait
for a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tapeline.functions.times import MINUTE, bucket_start, to_micros
from tapeline.functions.trades import bought, notional, sold
from tapeline.operators.candles import (
    CANDLE_KEYS,
    CANDLE_VALUES,
    merge_partial_candles,
    minute_parts,
    to_partial_candles,
)
from tapeline.sources.batch_table import BatchTable, read_batches
from tapeline.streaming.cleaner import for_each_clean_batch
from tapeline.streaming.runner import for_each_batch

BALANCE_MINUTES = 5

_TRADE_STRUCT = "struct<timestamp timestamp, trade_id long, price double>"
_PARTIAL_CANDLE_SCHEMA = f"symbol string, first {_TRADE_STRUCT}, last {_TRADE_STRUCT}, high double, low double, volume double, trades long"
_BALANCE_SUM_COLUMNS = ("buy_trades", "sell_trades", "buy_qty", "sell_qty")
_BALANCE_SCHEMA = (
    "symbol string, minute timestamp, span_minutes int, "
    "buy_trades long, sell_trades long, buy_qty double, sell_qty double"
)


def _merge_by_minute(parts: DataFrame) -> DataFrame:
    return merge_partial_candles(parts, CANDLE_KEYS)


def _merge_by_symbol(parts: DataFrame) -> DataFrame:
    return merge_partial_candles(parts, ["symbol"], ["turnover"])


def _aggregate_balances(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("symbol", *keys).agg(
        *[F.sum(name).alias(name) for name in _BALANCE_SUM_COLUMNS]
    )


def _aggregate_minute_balances(rows: DataFrame) -> DataFrame:
    return _aggregate_balances(rows, "minute", "span_minutes")


def live_candles(raw: DataFrame, folder: str) -> DataStreamWriter:
    """Build a job that cleans raw trades and maintains their one-minute candles."""
    table = BatchTable(folder, reduce=_merge_by_minute)
    return for_each_clean_batch(
        raw,
        folder,
        lambda trades, batch_id: table.append(minute_parts(trades), batch_id),
    )


def read_live_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the candles written by `live_candles`. Filters on symbol or minute are pushed down to the file scan."""
    return _merge_by_minute(
        read_batches(spark, folder, f"{_PARTIAL_CANDLE_SCHEMA}, minute timestamp")
    ).select(*CANDLE_KEYS, *CANDLE_VALUES)


def ticker_board(raw: DataFrame, folder: str) -> DataStreamWriter:
    """Build a job that cleans raw trades and maintains each symbol's last trade, price range and totals."""
    table = BatchTable(folder, reduce=_merge_by_symbol)

    def append_batch(trades: DataFrame, batch_id: int) -> None:
        table.append(
            _merge_by_symbol(
                to_partial_candles(trades.withColumn("turnover", notional()))
            ),
            batch_id,
        )

    return for_each_clean_batch(raw, folder, append_batch)


def read_ticker_board(spark: SparkSession, folder: str) -> DataFrame:
    """Read the board written by `ticker_board`. The last trade is the latest by event time, not arrival time."""
    return _merge_by_symbol(
        read_batches(spark, folder, f"{_PARTIAL_CANDLE_SCHEMA}, turnover double")
    ).select(
        "symbol",
        col("last.price").alias("last_price"),
        col("last.timestamp").alias("last_time"),
        col("last.trade_id").alias("last_trade_id"),
        col("trades").alias("trade_count"),
        col("low").alias("min_price"),
        col("high").alias("max_price"),
        col("volume").alias("total_qty"),
        col("turnover").alias("volume_usd"),
    )


def sliding_balance(
    trades: DataFrame, folder: str, minutes: int = BALANCE_MINUTES
) -> DataStreamWriter:
    """Build a job over clean trades that totals buys and sells per symbol, in windows sliding by one minute."""
    table = BatchTable(folder, reduce=_aggregate_minute_balances)
    trades_by_side = trades.select(
        "symbol",
        bucket_start("timestamp", MINUTE).alias("minute"),
        lit(minutes).alias("span_minutes"),
        bought(lit(1)).alias("buy_trades"),
        sold(lit(1)).alias("sell_trades"),
        bought("quantity").alias("buy_qty"),
        sold("quantity").alias("sell_qty"),
    )
    return for_each_batch(
        trades_by_side,
        folder,
        lambda batch_df, batch_id: table.append(
            _aggregate_minute_balances(batch_df), batch_id
        ),
    )


def read_sliding_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Read the balances written by `sliding_balance`, adding the buy share of total quantity."""
    # Explode per-minute aggregates, rather than individual trades, into the overlapping windows.
    windowed_df = (
        read_batches(spark, folder, _BALANCE_SCHEMA)
        .withColumn(
            "back", explode(sequence(lit(0).cast("long"), col("span_minutes") - 1))
        )
        .withColumn(
            "window_start",
            timestamp_micros(unix_micros("minute") - col("back") * to_micros(MINUTE)),
        )
    )
    buy_share = try_divide("buy_qty", col("buy_qty") + col("sell_qty"))
    return _aggregate_balances(windowed_df, "window_start").withColumn(
        "buy_share", buy_share
    )
