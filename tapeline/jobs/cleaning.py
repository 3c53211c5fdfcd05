"""Clean the raw log and write the clean export."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from tapeline.errors import BadDataError
from tapeline.operators.cleaning import (
    ID_KEYS,
    build_cleaning_audit,
    audit_aggregates,
    deduplicate_trades,
    filter_valid_trades,
    parse_fields,
)
from tapeline.operators.profiling import first_rows
from tapeline.operators.reports import count_trades_by_symbol
from tapeline.schemas import TRADE_FIELDS, TRADE_ORDER
from tapeline.scratch import materialize
from tapeline.sources.clean_export import write_export
from tapeline.sources.filesystem import require_disjoint_paths
from tapeline.sources.raw_log import is_malformed, read_log_records

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Audit counts from cleaning and a summary of the remaining trades."""

    counts: dict[str, int]
    types: dict[str, str]
    trades_per_symbol: DataFrame
    earliest_trades: DataFrame


def clean_log(
    spark: SparkSession,
    log_folder: str,
    strict: bool = False,
    dedup_keys: Sequence[str] = ID_KEYS,
) -> tuple[DataFrame, CleaningReport]:
    """Clean a raw log in a single pass and return the trades with a cleaning report.

    Malformed lines and trades with unparseable values are counted and skipped, or raise `BadDataError` if `strict`.
    """
    # Including status in the deduplication key collapses bad lines into one row per status while counting them.
    deduplicated_df = deduplicate_trades(
        read_log_records(spark, log_folder), [*dedup_keys, "status"]
    )
    error_observation = Observation()
    audit_observation = Observation()
    parsed_df = (
        parse_fields(deduplicated_df)
        .drop("arrival_seq")
        .observe(
            error_observation,
            zeroifnull(F.sum(when(is_malformed(), col("copies")))).alias(
                "damaged_lines"
            ),
            count_if("unreadable").alias("unreadable_rows"),
        )
        .filter(col("status") == "ok")
        .observe(audit_observation, *audit_aggregates())
    )
    # This write populates the observations. It must precede any global sort, whose sampling would double-count rows.
    trades = materialize(filter_valid_trades(parsed_df).select(*TRADE_FIELDS))

    error_counts = error_observation.get
    if strict and any(error_counts.values()):
        raise BadDataError(
            f"{log_folder} has {error_counts['damaged_lines']} damaged lines "
            f"and {error_counts['unreadable_rows']} trades with unreadable values"
        )
    counts = (
        error_counts
        | build_cleaning_audit(parsed_df, audit_observation).first().asDict()
    )
    log.info("cleaned %s: %s", log_folder, counts)

    report = CleaningReport(
        counts,
        dict(trades.dtypes),
        count_trades_by_symbol(trades),
        first_rows(trades, TRADE_ORDER),
    )
    return trades, report


def export_clean_log(
    spark: SparkSession,
    log_folder: str,
    export_folder: str,
    strict: bool = False,
    dedup_keys: Sequence[str] = ID_KEYS,
) -> CleaningReport:
    """Clean a log and overwrite the export with its trades sorted by time. A failed strict run writes nothing."""
    require_disjoint_paths(spark, log_folder, export_folder)
    trades, report = clean_log(spark, log_folder, strict, dedup_keys)
    write_export(trades, export_folder, by_time=True)
    return report
