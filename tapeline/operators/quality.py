"""Data quality checks for missing, late, mismatched and outlier trades, and for feed outages."""

import string
from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    timestamp_millis,
    translate,
    trim,
    try_subtract,
    unix_micros,
    unix_millis,
    upper,
    when,
    zeroifnull,
)

from tapeline.functions.columns import with_expensive_columns
from tapeline.functions.parsing import parse_epoch_millis, parse_receipt_time
from tapeline.functions.times import HOUR, MINUTE, bucket_start, to_micros
from tapeline.operators.cleaning import comparison_values
from tapeline.operators.joins import join_lookup
from tapeline.operators.messages import decode_messages
from tapeline.operators.ordered import (
    Running,
    make_daily_slicer,
    make_balanced_slicer,
    add_running_aggregates,
)
from tapeline.operators.quantiles import compute_exact_quantiles
from tapeline.schemas import TRADE_FIELDS

# Receipt times are truncated to seconds, so a negative lag of less than this may not be clock skew.
CLOCK_SKEW_MILLIS = 1000

# Code point offset from ASCII letters and digits to their Unicode full-width forms.
_FULL_WIDTH_OFFSET = 0xFEE0


def find_id_gaps(trades: DataFrame) -> DataFrame:
    """Return missing trade id ranges per symbol, with the timestamps of the trades before and after each gap."""
    trade_id = col("trade_id")
    prev_id = col("id_before")
    return (
        add_running_aggregates(
            trades.select("symbol", "trade_id", "timestamp"),
            ["symbol"],
            ["trade_id"],
            make_balanced_slicer(trades, ["trade_id"]),
            id_before=Running("max", "trade_id").before(),
            time_before=Running("last", "timestamp").before(),
        )
        .filter(prev_id + 1 < trade_id)
        .select(
            "symbol",
            (prev_id + 1).alias("first_missing_id"),
            (trade_id - 1).alias("last_missing_id"),
            try_subtract(trade_id - 1, prev_id).alias("missing"),
            "time_before",
            col("timestamp").alias("time_after"),
        )
    )


def find_id_collisions(raw: DataFrame) -> DataFrame:
    """Count the trades that deduplicating by id alone would drop, per pair of lost and kept symbols."""
    keyed_trades = raw.dropna(subset=["symbol", "trade_id"])
    colliding_ids = (
        keyed_trades.groupBy("trade_id")
        .agg(
            min_by("symbol", "arrival_seq").alias("kept_symbol"),
            (F.min("symbol") != F.max("symbol")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    return (
        join_lookup(keyed_trades, colliding_ids, ["trade_id"])
        .filter(col("symbol") != col("kept_symbol"))
        .groupBy(col("symbol").alias("lost_symbol"), "kept_symbol")
        .agg(
            count_distinct("trade_id").alias("lost_trades"),
            F.min("trade_id").alias("min_trade_id"),
            F.max("trade_id").alias("max_trade_id"),
        )
    )


def compute_ingest_latency(raw: DataFrame) -> DataFrame:
    """Compute exact percentiles of trade-to-receipt latency in milliseconds, per symbol and receipt hour."""
    received = with_expensive_columns(
        raw.dropna(subset=["symbol"]), {"at": parse_receipt_time("collected_at")}
    )
    latencies = received.select(
        "symbol",
        bucket_start("at", HOUR).alias("hour"),
        (unix_millis("at") - unix_millis(parse_epoch_millis("timestamp"))).alias("lag"),
    )
    clock_skew_count = when(
        col("lag") <= -CLOCK_SKEW_MILLIS, col("occurrences")
    ).otherwise(0)
    percentiles = {"min_ms": 0, "p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    return compute_exact_quantiles(
        latencies,
        ["symbol", "hour"],
        "lag",
        percentiles,
        clock_skew_rows=F.sum(clock_skew_count),
    ).withColumnRenamed("value_count", "row_count")


def compute_feed_health(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Report message counts by outcome and the longest gap between messages for each feed, subscribed or not."""
    order_cols = ["received_at", "message_seq"]
    timing_stats = (
        add_running_aggregates(
            messages.select("feed", *order_cols),
            ["feed"],
            order_cols,
            make_balanced_slicer(messages, order_cols),
            received_before=Running("max", "received_at").before(),
        )
        .groupBy("feed")
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.max(unix_micros("received_at") - unix_micros("received_before")).alias(
                "longest_silence_us"
            ),
        )
    )
    delivered_symbol = col("delivered_symbol")
    count_conditions = {
        "messages": lit(True),
        "accepted": delivered_symbol.isNotNull(),
        "rejected": delivered_symbol.isNull(),
        "wrong_symbol": delivered_symbol != col("symbol"),
    }
    return (
        decode_messages(messages)
        .groupBy(
            "feed", when(isnull("reason"), col("symbol")).alias("delivered_symbol")
        )
        .count()
        .join(subscriptions, "feed", "full")
        .groupBy("feed", "symbol")
        .agg(
            *[
                zeroifnull(F.sum(when(cond, col("count")))).alias(name)
                for name, cond in count_conditions.items()
            ]
        )
        .join(timing_stats, "feed", "left")
    )


def detect_downtime(messages: DataFrame, min_gap: timedelta = MINUTE) -> DataFrame:
    """Find periods longer than `min_gap` with no messages on any feed, which suggest a collector outage."""
    # A longer gap cannot fit inside a `min_gap` bucket, so only each bucket's first and last messages are needed.
    buckets = messages.groupBy(
        bucket_start("received_at", min_gap).alias("bucket")
    ).agg(
        F.min("received_at").alias("resumed_at"),
        F.max("received_at").alias("last_received"),
    )
    gap_start = Running("max", "last_received").before()
    gap_micros = unix_micros("resumed_at") - unix_micros("silent_since")
    return (
        add_running_aggregates(
            buckets, [], ["bucket"], make_daily_slicer("bucket"), silent_since=gap_start
        )
        .filter(gap_micros > to_micros(min_gap))
        .select("silent_since", "resumed_at", gap_micros.alias("silence_us"))
    )


def find_unlisted_symbols(trades: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return symbols without a subscription, with their row counts and a suggested match in `likely_meant`.

    Suggestions are matched after normalizing case, surrounding spaces and full-width characters.
    """
    ascii_chars = string.ascii_letters + string.digits
    full_width_chars = "".join(
        chr(ord(character) + _FULL_WIDTH_OFFSET) for character in ascii_chars
    )
    normalized = upper(trim(translate("symbol", full_width_chars, ascii_chars))).alias(
        "spelling"
    )
    return (
        trades.dropna(subset=["symbol"])
        .groupBy("symbol")
        .agg(count("*").alias("row_count"), normalized)
        .join(
            subscriptions.groupBy(normalized).agg(
                collect_set("symbol").alias("listed")
            ),
            "spelling",
            "left",
        )
        .filter(~array_contains("listed", col("symbol")).eqNullSafe(True))
        .select("symbol", "row_count", array_min("listed").alias("likely_meant"))
    )


def reconcile_trades(feed_trades: DataFrame, log_trades: DataFrame) -> DataFrame:
    """Count matching, mismatched, feed-only and log-only trades in two raw captures, per symbol and hour.

    Each source is deduplicated to the first record of a trade that has a symbol, an id and a parseable timestamp.
    If the timestamps differ, the log's timestamp determines the hour.
    """

    def prepare_records(raw: DataFrame, seq_col: str) -> DataFrame:
        return (
            raw.dropna(subset=["symbol", "trade_id"])
            .filter(isnotnull(parse_epoch_millis("timestamp")))
            .select(
                "symbol",
                "trade_id",
                comparison_values().alias("values"),
                col("arrival_seq").alias(seq_col),
            )
        )

    feed, log = col("in_feed"), col("in_log")
    hour = bucket_start(
        timestamp_millis(coalesce(log["timestamp"], feed["timestamp"])), HOUR
    )
    # Aggregating the union deduplicates and matches trades in a single shuffle.
    return (
        prepare_records(feed_trades, "feed_seq")
        .unionByName(prepare_records(log_trades, "log_seq"), allowMissingColumns=True)
        .groupBy("trade_id", "symbol")
        .agg(
            min_by("values", "feed_seq").alias("in_feed"),
            min_by("values", "log_seq").alias("in_log"),
        )
        .groupBy("symbol", hour.alias("hour"))
        .agg(
            count_if(feed == log).alias("agreeing"),
            count_if(feed != log).alias("differing"),
            count_if(log.isNull()).alias("feed_only"),
            count_if(feed.isNull()).alias("log_only"),
        )
    )


def detect_price_spikes(
    trades: DataFrame, tolerance: float = 0.01, min_trades: int = 3
) -> DataFrame:
    """Find trades whose relative deviation from the lower median price per symbol and minute exceeds `tolerance`."""

    def relative_deviation(price_col: str) -> Column:
        return col(price_col) / col("median_price") - 1

    keys = ["symbol", "minute"]
    by_minute = trades.withColumn("minute", bucket_start("timestamp", MINUTE))
    spike_minutes = (
        compute_exact_quantiles(
            by_minute, keys, "price", {"low": 0, "median_price": 50, "high": 100}
        )
        .filter(col("value_count") >= min_trades)
        .filter(
            (relative_deviation("high") > tolerance)
            | (relative_deviation("low") < -tolerance)
        )
        .select(*keys, "median_price", col("value_count").alias("minute_trades"))
    )
    return (
        join_lookup(by_minute, spike_minutes, keys)
        .withColumn("deviation", relative_deviation("price"))
        .filter(F.abs("deviation") > tolerance)
        .select(
            "trade_id",
            "symbol",
            "timestamp",
            "price",
            "median_price",
            "deviation",
            "minute_trades",
        )
    )


def compare_copies(
    source: DataFrame,
    copies: Mapping[str, DataFrame],
    stored_types: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Return missing and extra row counts, including duplicates, and summary statistics per copy of a trade table.

    All tables are grouped by the full row in a single shuffle, so the comparison is exact and needs no join. For a
    copy read with a fixed schema, `stored_types` gives the actual columns and types of its files.
    """
    schemas = {name: dict(copy.dtypes) for name, copy in copies.items()} | dict(
        stored_types or {}
    )
    tables = [table.select(*TRADE_FIELDS) for table in (source, *copies.values())]
    tagged = reduce(
        DataFrame.union,
        [table.withColumn("origin", lit(n)) for n, table in enumerate(tables)],
    )
    counts = tagged.groupBy(*TRADE_FIELDS).agg(
        *[count_if(col("origin") == n).alias(f"in_{n}") for n in range(len(tables))]
    )

    def build_comparison(index: int, name: str) -> Column:
        source_count = col("in_0")
        copy_count = col(f"in_{index}")
        copy_timestamp = when(copy_count > 0, col("timestamp"))
        return struct(
            lit(name).alias("format"),
            zeroifnull(F.sum(source_count)).alias("source_rows"),
            zeroifnull(F.sum(copy_count)).alias("copy_rows"),
            lit(len(schemas[name])).alias("column_count"),
            zeroifnull(F.sum(greatest(source_count - copy_count, lit(0)))).alias(
                "missing_rows"
            ),
            zeroifnull(F.sum(greatest(copy_count - source_count, lit(0)))).alias(
                "extra_rows"
            ),
            lit(schemas[name] == dict(source.dtypes)).alias("types_match"),
            F.min(copy_timestamp).alias("first_time"),
            F.max(copy_timestamp).alias("last_time"),
            F.sum(copy_count * col("quantity")).alias("total_quantity"),
        )

    comparisons = array(
        *[build_comparison(index, name) for index, name in enumerate(copies, start=1)]
    )
    return counts.agg(comparisons.alias("verdicts")).select(inline("verdicts"))
