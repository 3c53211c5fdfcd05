"""Replay archived tables as the input files and streams that the jobs read.

Used to reprocess historical data after a rule change. Rows are replayed in full and unmodified.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, lit, percentile_approx, url_encode

from tapeline.schemas import TRADE_FIELDS
from tapeline.session import get_shuffle_partitions
from tapeline.sources.filesystem import touch_files
from tapeline.sources.outputs import PARTS, sort_for_ordered_write
from tapeline.sources.raw_log import FILE_COLUMN, NAME_MARKER

NUM_DELIVERIES = 3


def _range_partition_and_sort(rows: DataFrame, order: str, *folders: str) -> DataFrame:
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *folders, order
    )
    return sort_for_ordered_write(partitioned, [order], folders)


def restore_raw_log(raw_trades: DataFrame, folder: str) -> None:
    """Write raw trades to a new JSON-lines log in arrival order."""
    records = _range_partition_and_sort(raw_trades, "arrival_seq").select(
        PARTS, *TRADE_FIELDS
    )
    records.write.partitionBy(PARTS).json(folder, ignoreNullFields=False)


def restore_export(lines: DataFrame, folder: str) -> None:
    """Write the archived lines of a clean export to a new folder. Readers do not depend on line order."""
    lines.select("line").write.text(folder)


def restore_log_files(lines: DataFrame, folder: str) -> None:
    """Append archived log files to a log folder, each as a folder of part files so that large ones span tasks."""
    (
        lines.withColumn(FILE_COLUMN, concat(lit(NAME_MARKER), url_encode("file_name")))
        .transform(_range_partition_and_sort, "line_seq", FILE_COLUMN)
        .select(FILE_COLUMN, PARTS, "line")
        .write.partitionBy(FILE_COLUMN, PARTS)
        .mode("append")
        .text(folder)
    )


def restore_text_feed(messages: DataFrame, folder: str) -> None:
    """Write single-line messages to a new folder as one delivery of text files whose names sort in message order."""
    _range_partition_and_sort(messages, "message_seq").select(
        PARTS, "value"
    ).write.partitionBy(PARTS).text(folder)
    touch_files(messages.sparkSession, folder)


def split_into_ranges(
    df: DataFrame, order: str, num_ranges: int = NUM_DELIVERIES
) -> Iterator[DataFrame]:
    """Split `df` into `num_ranges` contiguous ranges of `order`, all non-empty given enough distinct values."""
    sort_key = col(order).cast("long")
    lower_bounds = (
        df.agg(
            percentile_approx(sort_key, [i / num_ranges for i in range(num_ranges)])
        ).first()[0]
        or []
    )
    if len(set(lower_bounds)) < len(lower_bounds):
        distinct_keys = df.select(sort_key.alias(order)).dropna().distinct()
        lower_bounds = sorted(
            row[0] for row in distinct_keys.orderBy(desc(order)).take(num_ranges)
        )
    for start, end in pairwise([None, *lower_bounds[1:], None]):
        meets_lower_bound = lit(True) if start is None else sort_key >= start
        yield df.filter(
            meets_lower_bound if end is None else meets_lower_bound & (sort_key < end)
        )
