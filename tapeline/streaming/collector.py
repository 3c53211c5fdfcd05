"""Ingest feed messages into the raw JSON-lines log."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    count,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tapeline.operators.messages import get_accepted_trades
from tapeline.sources.batch_table import BATCH, format_batch_label, create_batch_writer
from tapeline.sources.outputs import PARTS, sort_for_ordered_write
from tapeline.streaming.runner import for_each_batch

log = logging.getLogger(__name__)


class Collector:
    """Appends trades from a message stream to a raw log, without validation or deduplication.

    Each record has exactly the seven raw fields. Its file path and line position give its arrival order.
    """

    def __init__(self, log_folder: str):
        self.log_folder = log_folder
        self.trades_written = 0
        self._counted_batch = -1

    def job(self, messages: DataFrame) -> DataStreamWriter:
        """Build the streaming job. `messages` must have the `FEED_MESSAGE` columns and a sortable `message_seq`."""
        return for_each_batch(messages, self.log_folder, self._flush)

    def _flush(self, messages: DataFrame, batch_id: int) -> None:
        arrival_key = struct(
            isnull("message_seq"), "message_seq", monotonically_increasing_id()
        )
        # Range partitioning scans the batch twice, so do it before the expensive decoding step.
        partitioned = messages.withColumn(
            "message_seq", arrival_key
        ).repartitionByRange("message_seq")
        observation = Observation()
        trades = get_accepted_trades(partitioned).observe(
            observation, count("*").alias("trades")
        )
        batch_label = when(spark_partition_id() >= 0, format_batch_label(batch_id))
        sorted_trades = sort_for_ordered_write(
            trades.withColumn(BATCH, batch_label), ["arrival_seq"], [BATCH]
        )
        create_batch_writer(sorted_trades.drop("arrival_seq"), PARTS).json(
            self.log_folder, ignoreNullFields=False
        )
        if batch_id > self._counted_batch and (
            trade_count := observation.get["trades"]
        ):
            self.trades_written, self._counted_batch = (
                self.trades_written + trade_count,
                batch_id,
            )
            log.info("flushed %d trades, %d in all", trade_count, self.trades_written)
