"""Test helpers for inspecting Spark physical plans and I/O metrics."""

import contextlib
import io

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative number of bytes a local session has read from files."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )
