"""Data quality checks for the completeness, timeliness and plausibility of ingested data."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import quality
from tapeline.operators.messages import get_accepted_trades
from tapeline.sources.archive import (
    feed_messages,
    raw_trades,
    read_table,
    stored_trades,
)


def reconcile_feed_with_log(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile archived feed messages with the raw log, reporting mismatches and trades missing from either."""
    return quality.reconcile_trades(
        get_accepted_trades(feed_messages(spark, archive)), raw_trades(spark, archive)
    )


def trade_id_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find each symbol's missing trade ID ranges for backfilling."""
    return quality.find_id_gaps(stored_trades(spark, archive))


def trade_id_collisions(spark: SparkSession, archive: str) -> DataFrame:
    """Report trades lost to cross-symbol ID collisions when deduplicating by trade ID alone."""
    return quality.find_id_collisions(raw_trades(spark, archive))


def ingest_latency(spark: SparkSession, archive: str) -> DataFrame:
    """Compute ingestion latency from the exchange to the log, per symbol and hour."""
    return quality.compute_ingest_latency(raw_trades(spark, archive))


def feed_health(spark: SparkSession, archive: str) -> DataFrame:
    """Report each feed's total, accepted and rejected message counts and its longest gap between messages."""
    return quality.compute_feed_health(
        feed_messages(spark, archive), read_table(spark, archive, "subscriptions")
    )


def price_spikes(spark: SparkSession, archive: str) -> DataFrame:
    """Find trades that deviate more than 1% from their minute's median price and would distort candles."""
    return quality.detect_price_spikes(stored_trades(spark, archive))


def collector_downtime(spark: SparkSession, archive: str) -> DataFrame:
    """Find intervals longer than one minute with no messages from any feed."""
    return quality.detect_downtime(feed_messages(spark, archive))


def unlisted_symbols(spark: SparkSession, archive: str) -> DataFrame:
    """Find misspelled and unknown symbols in the raw log, which would otherwise be reported as separate symbols."""
    return quality.find_unlisted_symbols(
        raw_trades(spark, archive), read_table(spark, archive, "subscriptions")
    )
