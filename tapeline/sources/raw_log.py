"""The raw log: JSON lines of unvalidated trades, in one file or in a folder of files.

Each entry of a log folder is one *log file*. An entry can itself be a folder of Spark part files, which are
treated as one logical file, in name order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)

from tapeline.operators.joins import join_lookup
from tapeline.operators.json_records import (
    BOOLEAN,
    INTEGER,
    STRING,
    JsonField,
    parse_records,
)
from tapeline.schemas import TRADE_FIELDS
from tapeline.scratch import materialize
from tapeline.session import configure
from tapeline.sources.feeds import create_landing_reader
from tapeline.sources.filesystem import join_path, to_file_uri, require_input

LOG_FIELDS = tuple(
    JsonField(name, name, json_type)
    for name, json_type in zip(
        TRADE_FIELDS, (STRING, INTEGER, STRING, STRING, BOOLEAN, INTEGER, STRING)
    )
)

# A multipart log file is a folder `file=@<URL-encoded name>`. The marker keeps an empty name valid.
FILE_COLUMN = "file"
NAME_MARKER = "@"

FILE_ORDER = ("path", "split_start", "row_id")


def _log_file_name(spark: SparkSession, folder: str) -> Column:
    """Extract the log file name from a row's `path`."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    root = join_path(to_file_uri(spark, folder), "")
    path = col("path")
    top_entry = substring_index(substr(path, lit(len(root) + 1)), "/", 1)
    entry = percent_decode(
        when(path.startswith(root), top_entry).otherwise(substring_index(path, "/", -1))
    )
    prefix = f"{FILE_COLUMN}={NAME_MARKER}"
    encoded_name = substr(entry, lit(len(prefix) + 1))
    return when(
        entry.startswith(prefix), url_decode(percent_decode(encoded_name))
    ).otherwise(entry)


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into the seven trade fields and a `status`: `ok`, `blank`, `malformed` or `wrong_type`."""
    status = (
        when(isnull("defect"), "ok")
        .when(col("defect") == "wrong_type", "wrong_type")
        .when(col("line").rlike(r"\A[ \t]*+\z"), "blank")
        .otherwise("malformed")
    )
    return (
        parse_records(lines, "line", LOG_FIELDS)
        .withColumn("status", status)
        .drop("defect", "bad_keys")
    )


def is_malformed() -> Column:
    """Return a predicate for lines from `check_lines` that are neither blank nor well-formed."""
    return ~col("status").isin("ok", "blank")


def read_log_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unparsed lines of a log into the `value` column."""
    require_input(spark, folder, "raw log")
    return configure(spark).read.text(folder, recursiveFileLookup=True)


def read_lines_with_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read each unparsed `line` of a log with the `FILE_ORDER` columns."""
    return read_log_text(spark, folder).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
    )


def _read_checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    return check_lines(read_lines_with_file_order(spark, folder))


def read_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of a log as a raw trade with its `status` and a sortable `arrival_seq`.

    Arrival order is determined by file path and line position, regardless of record contents.
    """
    return _read_checked_lines(spark, folder).select(
        struct(*FILE_ORDER).alias("arrival_seq"), *TRADE_FIELDS, "status"
    )


def read_raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the well-formed records of a log, ready for cleaning."""
    return read_log_records(spark, folder).filter(col("status") == "ok").drop("status")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate all lines, adding `file_name` and `line_no`. Only malformed lines keep their text in `line`.

    Row ids are consecutive within a file split, so a line number is the row id plus a per-split offset.
    This avoids processing a whole file in a single task.
    """
    split_keys = ["path", "split_start"]
    # Row ids depend on how splits are assigned to tasks, so both sides of the join must see the same scan.
    lines = materialize(
        _read_checked_lines(spark, folder).withColumn(
            "line", when(is_malformed(), col("line"))
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy(*split_keys)
    )
    split_offsets = (
        lines.groupBy(split_keys)
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_row_id"))
        .withColumn("file_name", _log_file_name(spark, folder))
        .select(
            *split_keys,
            "file_name",
            (cumulative_lines - col("last_row_id")).alias("offset"),
        )
    )
    return join_lookup(lines, split_offsets, split_keys).select(
        "file_name",
        (col("row_id") + col("offset")).alias("line_no"),
        "status",
        *TRADE_FIELDS,
        "line",
    )


def read_records_with_position(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fields of every line with its consecutive, 1-based `position` in the whole log."""
    lines = read_numbered_lines(spark, folder)
    # This unpartitioned window processes only one row per log file.
    lines_before = F.sum("count").over(Window.orderBy("file_name")) - col("count")
    file_offsets = (
        lines.groupBy("file_name")
        .count()
        .select("file_name", lines_before.alias("lines_before"))
    )
    position = col("lines_before") + col("line_no")
    return join_lookup(lines, file_offsets, ["file_name"]).select(
        position.alias("position"), *TRADE_FIELDS
    )


def stream_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream `file_name` and `line` from completed log files. Each micro-batch ingests all new files."""
    return (
        create_landing_reader(spark, folder)
        .text(folder)
        .select(col("_metadata.file_path").alias("path"), col("value").alias("line"))
        .select(_log_file_name(spark, folder).alias("file_name"), "line")
    )
