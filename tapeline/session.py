"""Spark session creation and configuration for trade data."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Required for correct results.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Use the last value of a duplicate JSON key instead of failing to parse the line.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only when not already set on the session.
PREFERRED_SETTINGS = {
    # Unlike INT96, these timestamps have min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Trades compress to about ten bytes each, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep per-symbol sketches in a hash table instead of falling back to sort-based aggregation after 128 symbols.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Apply per-group top-N limits before the shuffle for any N, not only up to 1,000.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
    # Deduplication state retains trade IDs indefinitely and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a high-volume feed's messages into session windows before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. This is idempotent and called by all readers."""
    preferred = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        preferred["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # With an isolated class loader, every restarted stream would recompile all its generated code.
        preferred["spark.sql.artifact.isolation.enabled"] = "false"
    for key, value in preferred.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, use the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("tapeline").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording the Python call site of every expression takes longer than planning it.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # One micro-batch can exceed the default of 100 entries, forcing recompilation on every batch.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
