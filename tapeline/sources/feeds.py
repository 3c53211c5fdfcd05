"""Streaming sources for landing folders, where feed messages and trades arrive as complete files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, struct
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tapeline.schemas import FEED_MESSAGE
from tapeline.session import configure
from tapeline.sources.filesystem import require_input

# By default, Spark silently skips files modified more than a week before the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def create_landing_reader(spark: SparkSession, folder: str) -> DataStreamReader:
    """Create a stream reader that ingests every file under `folder` once.

    There is no limit on files per micro-batch. Spark can split a backlog only by modification time, which would
    put a later duplicate of a trade into an earlier batch when a delivery spans several files.
    """
    require_input(spark, folder, "input folder")
    return configure(spark).readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )


def stream_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that land in `folder`."""
    return create_landing_reader(spark, folder).schema(schema).parquet(folder)


def _stream_text_feed(spark: SparkSession, folder: str) -> DataFrame:
    order_fields = ("file_modification_time", "file_path", "file_block_start")
    lines = create_landing_reader(spark, folder).text(folder)
    return lines.select(
        struct(*(f"_metadata.{name}" for name in order_fields)).alias("message_seq"),
        lit(folder.rstrip("/").rpartition("/")[2]).alias("feed"),
        current_timestamp().alias("received_at"),
        "value",
    )


def stream_feeds(
    spark: SparkSession, folders: Sequence[str], as_text: bool = False
) -> DataFrame:
    """Union the messages from several folders, each containing one or more feeds, into one stream.

    Parquet files contain full `FEED_MESSAGE` rows. Text files contain one raw message per line. For those, `feed`
    is the folder name, `received_at` is the batch start time, and `message_seq` consists of the file's modification
    time, path and split offset. Messages within a split keep their line order.
    """
    streams = [
        (
            _stream_text_feed(spark, folder)
            if as_text
            else stream_table(spark, folder, FEED_MESSAGE)
        )
        for folder in folders
    ]
    return reduce(DataFrame.unionByName, streams)
