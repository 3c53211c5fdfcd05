"""Helpers for ordered writes and for safely overwriting the output of a previous run."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import format_string, spark_partition_id

from tapeline.errors import UnsafeSetupError
from tapeline.functions.columns import integer_divide
from tapeline.sources.filesystem import list_entry_names

# Spark pads part numbers to five digits, so file names sort in numeric order only up to this many files.
PARTS_PER_FOLDER = 100_000
PARTS = "parts"

# Entries that Spark and this library write to an output folder: data files, partitions, markers and checksums.
_OUTPUT_ENTRY = re.compile(
    r"part-.+|\w+=.+|_SUCCESS|_temporary|_revision|_captures|\.spark-staging-.+|\..+\.crc"
)


def sort_for_ordered_write(
    df: DataFrame, order_cols: Sequence[str], partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the `PARTS` subfolder column and sort within partitions. `df` must be range-partitioned by `order_cols`.

    When written with `partitionBy(*partition_cols, PARTS)`, rows are ordered by path and line for any number of files.
    None of `partition_cols` may be a literal: Spark would drop it from this sort, then replace the sort with its own.
    """
    subfolder = format_string(
        "%05d", integer_divide(spark_partition_id(), PARTS_PER_FOLDER)
    )
    return df.withColumn(PARTS, subfolder).sortWithinPartitions(
        *partition_cols, PARTS, *order_cols
    )


def create_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Create a writer that overwrites all of `folder`, after checking that it contains only previous job output."""
    for name in list_entry_names(rows.sparkSession, folder):
        if not _OUTPUT_ENTRY.fullmatch(name):
            raise UnsafeSetupError(
                f"will not replace {folder}: {name} is not the output of a batch job"
            )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def publish(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in `folder` and read it back."""
    create_overwrite_writer(rows, folder).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
