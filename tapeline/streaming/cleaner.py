"""Clean a stream of raw trades using the same rules as the batch pipeline."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from tapeline.operators.cleaning import (
    ID_KEYS,
    deduplicate_trades,
    filter_valid_trades,
    parse_fields,
)
from tapeline.operators.messages import get_accepted_trades
from tapeline.schemas import TRADE_FIELDS
from tapeline.sources.batch_table import BatchTable
from tapeline.streaming.runner import for_each_batch


def for_each_clean_batch(
    raw: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, int], None],
    keys: Sequence[str] = ID_KEYS,
) -> DataStreamWriter:
    """Build a job that calls `batch_handler` with each micro-batch's first-seen clean trades and their `arrival_seq`.

    Spark's `dropDuplicates` would keep an arbitrary duplicate within a batch and shuffle all duplicates to one task.
    Instead, the state store counts rows per key, with partial aggregation before the shuffle. A key is new if and only
    if its total count equals its count in this batch. There is no watermark, as duplicates can arrive arbitrarily late.
    """
    # Rows with a null `arrival_seq` sort last.
    raw = raw.withColumn("arrival_seq", coalesce("arrival_seq", lit(2**63 - 1)))
    key_counts = raw.groupBy(*keys).agg(count("*").alias("copies_ever"))

    def clean_batch(rows_and_counts: DataFrame, batch_id: int) -> None:
        is_new = F.max("copies_ever") == count_if(isnull("copies_ever"))
        new_trades = deduplicate_trades(rows_and_counts, keys, is_new=is_new).filter(
            "is_new"
        )
        batch_handler(
            filter_valid_trades(parse_fields(new_trades)).select(
                "arrival_seq", *TRADE_FIELDS
            ),
            batch_id,
        )

    return for_each_batch(
        raw.unionByName(key_counts, allowMissingColumns=True),
        folder,
        clean_batch,
        mode="update",
    )


def clean_to_store(
    messages: DataFrame, store_folder: str, keys: Sequence[str] = ID_KEYS
) -> DataStreamWriter:
    """Build a job that decodes and cleans feed messages and appends the trades to a Parquet store."""
    table = BatchTable(store_folder)

    def append_batch(trades: DataFrame, batch_id: int) -> None:
        table.append(trades.select(*TRADE_FIELDS), batch_id)

    return for_each_clean_batch(
        get_accepted_trades(messages), store_folder, append_batch, keys
    )
