"""The trade store: clean trades as Snappy-compressed Parquet, unpartitioned or partitioned by day or micro-batch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tapeline.errors import UnsafeSetupError
from tapeline.functions.times import is_on_days, utc_date
from tapeline.schemas import TRADE, TRADE_FIELDS, TRADE_ORDER
from tapeline.session import configure
from tapeline.sources.batch_table import BATCH, is_batch_table, read_batches
from tapeline.sources.filesystem import join_path, exists, has_data, require_input
from tapeline.sources.outputs import create_overwrite_writer

DAY_COLUMN = "trade_date"
COMPRESSION = "snappy"


def _read_parquet(
    spark: SparkSession, folder: str, *extra_fields: StructField
) -> DataFrame:
    require_input(spark, folder, "trade table")
    schema = StructType([*TRADE.fields, *extra_fields])
    if is_batch_table(spark, folder):
        return read_batches(spark, folder, schema)
    return (
        configure(spark)
        .read.schema(schema)
        .parquet(folder)
        .select(*schema.fieldNames())
    )


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read the seven fields of all stored trades, regardless of partition layout."""
    return _read_parquet(spark, folder)


def read_store_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Read stored trades with their `trade_date`. Filters on it prune partitions if the store is partitioned by day."""
    if _is_partitioned_by_day(spark, folder):
        return _read_parquet(spark, folder, StructField(DAY_COLUMN, DateType()))
    return read_store(spark, folder).withColumn(DAY_COLUMN, utc_date("timestamp"))


def filter_by_days(trades: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter trades to the given days, using row group skipping and, where available, partition pruning."""
    if DAY_COLUMN in trades.columns:
        trades = trades.filter(
            col(DAY_COLUMN).isin([lit(day.isoformat()).cast("date") for day in days])
        )
    return trades.filter(is_on_days("timestamp", days)).drop(DAY_COLUMN)


def read_store_with_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Read stored trades with the `origin` they were appended under, defaulting to `store` for the original rows."""
    return _read_parquet(spark, folder, StructField("origin", StringType())).fillna(
        {"origin": "store"}
    )


def _is_partitioned_by_day(spark: SparkSession, folder: str) -> bool:
    return exists(spark, join_path(folder, f"{DAY_COLUMN}=*"))


def _prepare_write_layout(
    trades: DataFrame, by_day: bool
) -> tuple[DataFrame, list[str]]:
    """Return the trades to write, repartitioned and sorted if `by_day`, and their partition columns."""
    configure(trades.sparkSession)
    if not by_day:
        return trades, []
    # Range partitioning spreads a high-volume day across tasks and clusters files by symbol for data skipping.
    sort_cols = [DAY_COLUMN, "symbol", *TRADE_ORDER]
    dated_trades = trades.withColumn(DAY_COLUMN, utc_date("timestamp"))
    return dated_trades.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ), [DAY_COLUMN]


def write_store(trades: DataFrame, folder: str, by_day: bool = False) -> None:
    """Overwrite the store in `folder`."""
    df, partition_cols = _prepare_write_layout(trades.select(*TRADE_FIELDS), by_day)
    create_overwrite_writer(df, folder).parquet(
        folder, partitionBy=partition_cols, compression=COMPRESSION
    )


def replace_day(trades: DataFrame, folder: str, day: date) -> None:
    """Overwrite the partition for `day` with that day's `trades`, if there are any. Other days are untouched."""
    spark = trades.sparkSession
    if has_data(spark, folder) and not _is_partitioned_by_day(spark, folder):
        raise UnsafeSetupError(f"the trade table is not laid out by day: {folder}")
    df, partition_cols = _prepare_write_layout(
        filter_by_days(trades, [day]).select(*TRADE_FIELDS), by_day=True
    )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, partitionBy=partition_cols, compression=COMPRESSION)


def append_to_store(trades: DataFrame, folder: str, origin: str) -> None:
    """Append trades as new files that follow the store's partition layout. Existing files are untouched.

    If a stream writes the store, they go to `batch=appended`. Their ids are not added to its deduplication state.
    """
    spark = trades.sparkSession
    by_day = _is_partitioned_by_day(spark, folder)
    if is_batch_table(spark, folder) or exists(spark, join_path(folder, "_checkpoint")):
        folder = join_path(folder, f"{BATCH}=appended")
    elif not by_day and exists(spark, join_path(folder, "*=*")):
        raise UnsafeSetupError(
            f"cannot append to a trade table with unknown partitions: {folder}"
        )
    df, partition_cols = _prepare_write_layout(
        trades.select(*TRADE_FIELDS, lit(origin).alias("origin")), by_day
    )
    df.write.parquet(
        folder, mode="append", partitionBy=partition_cols, compression=COMPRESSION
    )
