"""Apply retention to the trade table by archiving expired trades as one-minute candles."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tapeline.errors import BadDataError
from tapeline.functions.times import utc_date
from tapeline.operators.candles import minute_candles
from tapeline.scratch import materialize
from tapeline.session import configure
from tapeline.sources.filesystem import (
    make_folder,
    require_disjoint_paths,
    require_input,
)
from tapeline.sources.store import (
    DAY_COLUMN,
    read_store,
    read_store_by_day,
    write_store,
)

log = logging.getLogger(__name__)

_ARCHIVE_SCHEMA = (
    "symbol string, minute timestamp, open double, high double, low double, close double, volume double, trades long, "
    f"{DAY_COLUMN} date"
)


@dataclass(frozen=True)
class ArchivalReport:
    """Counts of trades archived and trades retained in the new table."""

    retired: int
    remaining: int


def read_candle_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the one-minute candles of all archived trades, including `trade_date`."""
    require_input(spark, folder, "candle archive")
    return configure(spark).read.schema(_ARCHIVE_SCHEMA).parquet(folder)


def archive_trades(
    spark: SparkSession,
    store_folder: str,
    archive_folder: str,
    cutoff: date,
    remaining_folder: str,
) -> ArchivalReport:
    """Archive trades dated before `cutoff` as candles, and overwrite `remaining_folder` with the rest.

    The source store is not modified; the caller deletes it after switching to the new table. That table is written
    only if the trade counts read back from the archive reconcile with the expired trades. Only the affected day
    partitions are overwritten, so the job can be rerun after an interruption or with a later cutoff. Raises
    `BadDataError` rather than overwrite a partition with fewer trades, such as late arrivals for an archived day.
    """
    for source, output in (
        (store_folder, archive_folder),
        (store_folder, remaining_folder),
    ):
        require_disjoint_paths(spark, source, output)
    require_disjoint_paths(spark, archive_folder, remaining_folder)
    trades = read_store_by_day(spark, store_folder)
    is_expired = col(DAY_COLUMN) < lit(cutoff.isoformat()).cast("date")
    expired_counts = materialize(
        trades.filter(is_expired).groupBy(DAY_COLUMN).agg(count("*").alias("expired"))
    )
    make_folder(spark, archive_folder)

    def get_reconciliation_counts() -> DataFrame:
        archived = (
            read_candle_archive(spark, archive_folder)
            .groupBy(DAY_COLUMN)
            .agg(F.sum("trades").alias("archived"))
        )
        return expired_counts.join(archived, DAY_COLUMN, "left").fillna({"archived": 0})

    if (
        row := get_reconciliation_counts()
        .filter(col("archived") > col("expired"))
        .first()
    ):
        raise BadDataError(
            f"the archive has {row.archived} trades of {row[DAY_COLUMN]}, the store only {row.expired}"
        )
    candles = minute_candles(trades.filter(is_expired)).withColumn(
        DAY_COLUMN, utc_date("minute")
    )
    writer = candles.hint("rebalance", DAY_COLUMN).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(archive_folder, mode="overwrite", partitionBy=DAY_COLUMN)
    if (
        row := get_reconciliation_counts()
        .filter(col("archived") != col("expired"))
        .first()
    ):
        raise BadDataError(
            f"the archive accounts for {row.archived} of the {row.expired} trades of {row[DAY_COLUMN]}"
        )

    write_store(trades.filter(~is_expired), remaining_folder, by_day=True)
    total_archived = expired_counts.agg(zeroifnull(F.sum("expired"))).first()[0]
    report = ArchivalReport(total_archived, read_store(spark, remaining_folder).count())
    log.info("retired the trades of %s before %s: %s", store_folder, cutoff, report)
    return report
