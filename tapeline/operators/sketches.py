"""Approximate aggregates and samples whose shuffle size scales with the number of symbols rather than trades."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    call_function,
    col,
    concat,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tapeline.functions.parsing import parse_epoch_millis
from tapeline.functions.times import utc_date
from tapeline.functions.trades import notional
from tapeline.schemas import TRADE_ORDER

PERCENTILES = (25, 50, 75, 95, 99)

# 2**14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# Tracking this many items needs a 4096-entry table, which bounds the count error at 3.5 per 4096 trades.
MAX_TRACKED_SIZES = 3000


def estimate_quantiles(
    trades: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate price, quantity and notional percentiles per symbol, each within `rank_error` of its true rank."""
    measures = {
        "price": col("price"),
        "quantity": col("quantity"),
        "notional": notional(),
    }
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = round(1 / rank_error)
    return (
        trades.groupBy("symbol")
        .agg(
            F.count("*").alias("trades"),
            *[
                percentile_approx(value, fractions, accuracy).alias(name)
                for name, value in measures.items()
            ],
        )
        .unpivot(["symbol", "trades"], list(measures), "measure", "estimates")
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumn("percentile", get(lit(list(percentiles)), col("place")))
        .select("symbol", "measure", "percentile", "trades", "estimate")
    )


def build_daily_id_sketches(raw: DataFrame) -> DataFrame:
    """Aggregate a raw log into a row count and a mergeable HyperLogLog sketch of trade ids per symbol and day."""
    return (
        raw.withColumn("trade_date", utc_date(parse_epoch_millis("timestamp")))
        .dropna(subset=["symbol", "trade_id", "trade_date"])
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("row_count"),
            hll_sketch_agg("trade_id", DISTINCT_SKETCH_BITS).alias("ids"),
        )
    )


def estimate_distinct_per_day(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct trades per symbol and day, from `build_daily_id_sketches`."""
    return sketches.withColumn("distinct_trades", hll_sketch_estimate("ids")).drop(
        "ids"
    )


def estimate_distinct_over_days(
    sketches: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Return row counts and estimated distinct trades per symbol over an inclusive date range.

    An id seen on several days counts once.
    """
    return (
        sketches.filter(
            col("trade_date").between(start_date.isoformat(), end_date.isoformat())
        )
        .groupBy("symbol")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_trades"),
        )
    )


def estimate_frequent_sizes(
    trades: DataFrame, count: int = 5, tracked: int = MAX_TRACKED_SIZES
) -> DataFrame:
    """Estimate the `count` most frequent quantities per symbol using a bounded top-k sketch.

    The sketch returns only quantities whose frequency exceeds its error bound. The rest are about as frequent as
    those it evicts, so a short result is padded with the minimum quantities of a few hash buckets, each with count 1.
    """
    num_buckets = 2 * count
    bucket = pmod(xxhash64("quantity"), lit(num_buckets))
    bucket_mins = array_compact(
        array(*(F.min(when(bucket == n, col("quantity"))) for n in range(num_buckets)))
    )
    top_k = call_function("approx_top_k", col("quantity"), lit(count), lit(tracked))
    padding = transform(
        F.slice(array_except("fillers", "top.item"), 1, count - size("top")),
        lambda quantity: struct(
            quantity.alias("item"), lit(1).cast("long").alias("count")
        ),
    )
    sizes = (
        trades.groupBy("symbol")
        .agg(
            F.count("*").alias("symbol_trades"),
            top_k.alias("top"),
            bucket_mins.alias("fillers"),
        )
        .select(
            "symbol",
            "symbol_trades",
            inline(concat("top", padding)).alias("quantity", "estimated_count"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("estimated_count"), "quantity")
    )
    return sizes.select(
        "symbol",
        rank.alias("frequency_rank"),
        "quantity",
        "estimated_count",
        "symbol_trades",
    )


def stratified_sample(
    trades: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` trades per symbol. `weight` is the number of trades each row represents.

    The trades with the smallest id hashes are selected, so the sample does not depend on the file layout.
    """
    hash_window = Window.partitionBy("symbol").orderBy(
        xxhash64("trade_id", lit(seed)), "trade_id"
    )
    sampled = trades.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= sample_size
    )
    sample_no = row_number().over(Window.partitionBy("symbol").orderBy(*TRADE_ORDER))
    return (
        sampled.withColumn("sample_no", sample_no)
        .join(trades.groupBy("symbol").count(), "symbol")
        .withColumn("weight", col("count") / least("count", lit(sample_size)))
        .select(
            "symbol",
            "sample_no",
            "trade_id",
            "timestamp",
            "price",
            "quantity",
            "weight",
        )
    )
