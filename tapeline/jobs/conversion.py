"""Convert clean trades between JSON Lines and Parquet, and verify that no data is lost."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide, xxhash64, zeroifnull

from tapeline.errors import BadDataError
from tapeline.operators.profiling import first_rows
from tapeline.operators.quality import compare_copies
from tapeline.schemas import TRADE_FIELDS, TRADE_ORDER
from tapeline.scratch import materialize
from tapeline.sources.clean_export import (
    infer_export_types,
    cache_parsed_export,
    read_export,
    write_export,
)
from tapeline.sources.filesystem import (
    join_path,
    count_input_files,
    require_disjoint_paths,
)
from tapeline.sources.store import read_store, write_store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoreReport:
    """Summary of a trade table, read back after writing."""

    row_count: int
    column_count: int
    types: dict[str, str]
    earliest_trades: DataFrame


@dataclass(frozen=True)
class ConversionReport:
    """Summary of the new table and a size comparison with the export."""

    sizes: dict[str, float]
    store: StoreReport


def _count_and_checksum() -> list[Column]:
    """Return row count and checksum aggregates. Both are order-independent, so the rows need no shuffle."""
    checksum = F.sum(xxhash64(*TRADE_FIELDS).cast("decimal(38,0)"))
    return [count("*").alias("rows"), checksum.alias("checksum")]


def store_and_verify(trades: DataFrame, store_folder: str) -> StoreReport:
    """Overwrite the trade table, read it back, and fail unless its row count, checksum and schema match `trades`."""
    write_observation = Observation()
    write_store(trades.observe(write_observation, *_count_and_checksum()), store_folder)
    stored_df = trades.sparkSession.read.parquet(store_folder)
    actual = stored_df.agg(*_count_and_checksum()).first()
    if (
        actual.asDict() != write_observation.get
        or stored_df.dtypes != trades.select(*TRADE_FIELDS).dtypes
    ):
        raise BadDataError(
            f"{store_folder} does not hold the trades that were written to it"
        )
    log.info("stored and verified %d trades in %s", actual.rows, store_folder)
    return StoreReport(
        actual.rows,
        len(stored_df.columns),
        dict(stored_df.dtypes),
        first_rows(stored_df, TRADE_ORDER, 3),
    )


def compare_sizes(
    spark: SparkSession, export_folder: str, store_folder: str
) -> DataFrame:
    """Return one row with each folder's data file count and byte size, and the size `ratio`. No files are opened."""

    def get_file_stats(folder: str, prefix: str) -> DataFrame:
        files_df = spark.read.format("binaryFile").load(
            folder, recursiveFileLookup=True
        )
        # Count files from the listing, because a scan skips empty files.
        return files_df.agg(
            lit(count_input_files(files_df)).cast("long").alias(f"{prefix}_files"),
            zeroifnull(F.sum("length")).alias(f"{prefix}_bytes"),
        )

    stats_df = get_file_stats(export_folder, "jsonl").unionByName(
        get_file_stats(store_folder, "parquet"), allowMissingColumns=True
    )
    columns = ["jsonl_files", "parquet_files", "jsonl_bytes", "parquet_bytes"]
    sizes_df = stats_df.agg(*[F.max(name).alias(name) for name in columns])
    return sizes_df.withColumn("ratio", try_divide("jsonl_bytes", "parquet_bytes"))


def convert_export(
    spark: SparkSession, export_folder: str, store_folder: str
) -> ConversionReport:
    """Overwrite the trade table with the complete records from an export."""
    require_disjoint_paths(spark, export_folder, store_folder)
    store_report = store_and_verify(read_export(spark, export_folder), store_folder)
    sizes = compare_sizes(spark, export_folder, store_folder).first().asDict()
    log.info("converted %s: %s", export_folder, sizes)
    return ConversionReport(sizes, store_report)


def verify_roundtrip(trades: DataFrame, folder: str) -> DataFrame:
    """Export `trades` under `folder`, convert the export to Parquet, and compare both with `trades` row by row."""
    spark = trades.sparkSession
    export_folder = join_path(folder, "jsonl")
    store_folder = join_path(folder, "parquet")
    write_export(trades, export_folder)
    with cache_parsed_export(spark, export_folder):
        exported_df = read_export(spark, export_folder)
        write_store(exported_df, store_folder)
        copies = {"jsonl": exported_df, "parquet": spark.read.parquet(store_folder)}
        return materialize(
            compare_copies(
                trades, copies, {"jsonl": infer_export_types(spark, export_folder)}
            )
        )


def measure_footprint(trades: DataFrame, folder: str) -> DataFrame:
    """Write `trades` in both formats under `folder`; return one row with the row, file and byte counts of each."""
    spark = trades.sparkSession
    export_folder = join_path(folder, "jsonl")
    store_folder = join_path(folder, "parquet")
    write_export(trades, export_folder)
    write_store(trades, store_folder)
    return compare_sizes(spark, export_folder, store_folder).select(
        spark.read.text(export_folder).agg(count("*")).scalar().alias("jsonl_rows"),
        read_store(spark, store_folder).agg(count("*")).scalar().alias("parquet_rows"),
        "*",
    )
