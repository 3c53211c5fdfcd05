"""Trade execution analytics: benchmark prices, sweeps, markouts, cross prices and peak trade rates.

Several operators pre-aggregate trades to one row per symbol and millisecond. This caps each symbol at 60,000
rows per minute regardless of trading activity, which bounds the size of any fixed-duration window.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    shiftright,
    size,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from tapeline.functions.columns import alias_columns
from tapeline.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    bucket_start,
    to_micros,
    shift_time,
    utc_date,
)
from tapeline.functions.trades import bought, notional, side, sold
from tapeline.operators.joins import join_as_of
from tapeline.operators.ordered import (
    Running,
    make_balanced_slicer,
    add_running_aggregates,
)
from tapeline.operators.spans import aggregate_trailing_window
from tapeline.schemas import TRADE_ORDER
from tapeline.scratch import materialize

SWEEP_BLOCK_BITS = 16


def _last_price() -> Column:
    return max_by("price", "trade_id")


def compute_benchmark_prices(trades: DataFrame) -> DataFrame:
    """Compute the average price, VWAP and TWAP per symbol and hour.

    TWAP weights each price by the time until the symbol's next trade or the end of the hour, whichever is first.
    """
    timestamp_aggs = trades.groupBy("symbol", col("timestamp").alias("start")).agg(
        F.max("timestamp").alias("end"),
        _last_price().alias("last_price"),
        lit(0.0).alias("price_millis"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        count("*").alias("trades"),
        F.sum("price").alias("price_sum"),
        F.sum("quantity").alias("volume"),
        F.sum(notional()).alias("turnover"),
    )

    def clamped_mean(sum_col: str, total_weight: Column) -> Column:
        # Clamp to [low, high], since rounding error can push the mean outside that range.
        return least(greatest(col(sum_col) / total_weight, "low"), "high")

    return _roll_up_intervals(_roll_up_intervals(timestamp_aggs, MINUTE), HOUR).select(
        "symbol",
        col("bucket").alias("hour"),
        "trades",
        clamped_mean("price_sum", col("trades")).alias("avg_price"),
        clamped_mean("turnover", col("volume")).alias("vwap"),
        clamped_mean("price_millis", unix_millis("end") - unix_millis("start")).alias(
            "twap"
        ),
    )


def _roll_up_intervals(intervals: DataFrame, width: timedelta) -> DataFrame:
    """Merge trading intervals into one per symbol and bucket, spanning the first trade to the end of the bucket.

    `price_millis` is the time integral of price over an interval. The last price is carried forward across gaps.
    """
    bucket_end = shift_time("bucket", width)
    next_start = lead("start").over(
        Window.partitionBy("bucket", "symbol").orderBy("start")
    )
    gap_millis = unix_millis(coalesce(next_start, bucket_end)) - unix_millis("end")
    return (
        intervals.withColumn("bucket", bucket_start("start", width))
        .withColumn(
            "price_millis", col("price_millis") + col("last_price") * gap_millis
        )
        .groupBy("bucket", "symbol")
        .agg(
            F.min("start").alias("start"),
            max_by("last_price", "start").alias("last_price"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            *[
                F.sum(name).alias(name)
                for name in (
                    "price_millis",
                    "trades",
                    "price_sum",
                    "volume",
                    "turnover",
                )
            ],
        )
        .withColumn("end", bucket_end)
    )


def compute_markouts(
    trades: DataFrame, horizons_in_seconds: Sequence[int] = (5, 60)
) -> DataFrame:
    """Return each trade's last subsequent price within each horizon and the taker's markout in basis points."""
    horizons = {
        f"{seconds}s": to_micros(seconds * SECOND) for seconds in horizons_in_seconds
    }
    # Explode each trade into itself plus one quote per horizon, shifted back by that horizon and sorted before trades
    # with the same timestamp. The last price within a horizon is then the most recent quote.
    trade_micros = unix_micros("timestamp")
    is_trade = isnull("horizon")
    order_cols = ["moment", "trade_id"]
    events = trades.withColumn(
        "horizon", explode(lit([None, *horizons.values()]))
    ).withColumn(
        "moment",
        when(is_trade, 2 * trade_micros + 1).otherwise(
            2 * (trade_micros - col("horizon"))
        ),
    )
    price = col("price")
    running_aggs = {}
    future_prices = {}
    for label, horizon in horizons.items():
        is_quote = col("horizon") == horizon
        running_aggs[f"quoted_at_{label}"] = Running(
            "max", when(is_quote, trade_micros)
        )
        running_aggs[f"quote_{label}"] = Running("last", when(is_quote, price))
        future_prices[label] = when(
            col(f"quoted_at_{label}") > trade_micros, col(f"quote_{label}")
        )
    markouts = {
        label: 10_000
        * when(col("is_buyer_maker"), price - future_price).otherwise(
            future_price - price
        )
        / price
        for label, future_price in future_prices.items()
    }
    with_quotes = add_running_aggregates(
        events,
        ["symbol"],
        order_cols,
        make_balanced_slicer(events, order_cols),
        **running_aggs,
    )
    return with_quotes.filter(is_trade).select(
        "trade_id",
        "symbol",
        side().alias("side"),
        "price",
        *alias_columns(
            {
                f"price_{label}": future_price
                for label, future_price in future_prices.items()
            }
        ),
        *alias_columns(
            {f"markout_{label}": markout for label, markout in markouts.items()}
        ),
    )


def estimate_effective_spreads(
    trades: DataFrame, max_gap: timedelta = 5 * SECOND
) -> DataFrame:
    """Estimate the bid-ask spread in basis points per symbol and hour, without quote data.

    Takers buy at the ask and sell at the bid. For consecutive opposite-side trades at most `max_gap` apart, the
    buy price minus the sell price is therefore the spread, plus price drift that averages out over many `flips`.
    """
    price = col("price")
    previous_price = col("previous_price")
    ask_minus_bid = when(col("is_buyer_maker"), previous_price - price).otherwise(
        price - previous_price
    )
    lag_aggs = {
        f"previous_{name}": Running("last", name).before()
        for name in ("price", "is_buyer_maker")
    }
    lag_aggs["previous_time"] = Running("max", "timestamp").before()
    return (
        add_running_aggregates(
            trades,
            ["symbol"],
            TRADE_ORDER,
            make_balanced_slicer(trades, TRADE_ORDER),
            **lag_aggs,
        )
        .filter(col("is_buyer_maker") != col("previous_is_buyer_maker"))
        .filter(col("previous_time") >= shift_time("timestamp", -max_gap))
        .groupBy("symbol", bucket_start("timestamp", HOUR).alias("hour"))
        .agg(
            count("*").alias("flips"),
            avg(20_000 * ask_minus_bid / (price + previous_price)).alias("spread_bps"),
        )
    )


def compute_cross_prices(
    trades: DataFrame, base_symbol: str, max_age: timedelta = MINUTE
) -> DataFrame:
    """Price other symbols' trades in the base asset using an as-of join.

    The cross price is null if the base symbol has no trade within the preceding `max_age`.
    """
    is_base = col("symbol") == base_symbol
    quotes = (
        trades.filter(is_base)
        .groupBy("timestamp")
        .agg(F.max("trade_id").alias("trade_id"), _last_price().alias("price"))
        .withColumn("quote", struct("timestamp", "trade_id", "price"))
    )
    is_fresh = col("base.timestamp") >= shift_time("timestamp", -max_age)
    return (
        join_as_of(
            trades.filter(~is_base),
            {"base": quotes},
            [],
            make_balanced_slicer(trades, TRADE_ORDER),
        )
        .withColumn("base", when(is_fresh, col("base")))
        .select(
            "trade_id",
            "symbol",
            "timestamp",
            "price",
            col("base.trade_id").alias("base_trade_id"),
            col("base.price").alias("base_price"),
            (col("price") / col("base.price")).alias("cross_price"),
        )
    )


def compute_peak_trade_rates(
    trades: DataFrame, window_duration: timedelta = 5 * SECOND
) -> DataFrame:
    """Find the trailing window with the most trades per symbol and day.

    Only windows that end at a trade are considered. Ties go to the earliest window.
    """
    timestamp_aggs = trades.groupBy("symbol", "timestamp").agg(
        count("*").alias("trades"),
        count("*").alias("span_trades"),
        F.sum(notional()).alias("span_turnover"),
    )
    rolling_aggs = aggregate_trailing_window(
        timestamp_aggs,
        ["symbol"],
        "timestamp",
        window_duration,
        sums=["span_trades", "span_turnover"],
    )
    peak_sort_key = struct(
        (-col("span_trades")).alias("rank"), "timestamp", "span_turnover"
    )
    return (
        rolling_aggs.groupBy("symbol", utc_date("timestamp").alias("trade_date"))
        .agg(F.min(peak_sort_key).alias("peak"), F.sum("trades").alias("day_trades"))
        .select(
            "symbol",
            "trade_date",
            col("peak.timestamp").alias("peak_end"),
            (-col("peak.rank")).alias("peak_trades"),
            col("peak.span_turnover").alias("peak_turnover"),
            "day_trades",
        )
    )


def aggregate_flow_by_timestamp(trades: DataFrame, is_trigger: Column) -> DataFrame:
    """Aggregate trade count and buy and sell quantity per symbol and timestamp.

    `leads` is true if any trade in the group matches `is_trigger`.
    """
    return trades.groupBy("symbol", "timestamp").agg(
        count("*").alias("trades"),
        F.sum(bought("quantity")).alias("buy_qty"),
        F.sum(sold("quantity")).alias("sell_qty"),
        bool_or(is_trigger).alias("leads"),
    )


def aggregate_followup_flow(
    flow: DataFrame, window_duration: timedelta = MINUTE
) -> DataFrame:
    """Sum a symbol's order flow in the window after each `leads` row from `aggregate_flow_by_timestamp`.

    To avoid a range join with the subsequent trades, each `leads` row emits one probe row at the end of its
    window, where the trailing sums give the result.
    """
    sum_cols = ["trades", "buy_qty", "sell_qty"]
    is_probe = col("is_probe")
    events = flow.withColumn(
        "is_probe", explode(array_distinct(array(lit(False), "leads")))
    ).select(
        "symbol",
        is_probe,
        when(is_probe, shift_time("timestamp", window_duration))
        .otherwise(col("timestamp"))
        .alias("timestamp"),
        *[when(~is_probe, col(name)).alias(name) for name in sum_cols],
    )
    return (
        aggregate_trailing_window(
            events, ["symbol"], "timestamp", window_duration, sums=sum_cols
        )
        .filter(is_probe)
        .select(
            "symbol",
            shift_time("timestamp", -window_duration).alias("timestamp"),
            *sum_cols,
        )
        .withColumnRenamed("trades", "followers")
    )


def reconstruct_taker_sweeps(
    trades: DataFrame, block_bits: int = SWEEP_BLOCK_BITS
) -> DataFrame:
    """Reconstruct taker orders from runs of fills with consecutive ids and the same symbol, side and timestamp.

    Runs are first detected within blocks of `2**block_bits` ids to bound the group size. Only partial sweeps
    that touch a block boundary can continue in another block, so only those need a second merge pass.
    """
    sweep_keys = ["timestamp", "symbol", "side"]
    block_window = Window.partitionBy(*sweep_keys, "block").orderBy("trade_id")
    block_offset = pmod("trade_id", lit(2**block_bits))
    partial_sweeps = materialize(
        trades.withColumns(
            {"side": side(), "block": shiftright("trade_id", block_bits)}
        )
        .withColumn("run", block_offset - row_number().over(block_window))
        .groupBy(*sweep_keys, "block", "run")
        .agg(
            F.min("trade_id").alias("first_trade_id"),
            F.max("trade_id").alias("last_trade_id"),
            collect_set("price").alias("prices"),
            min_by("price", "trade_id").alias("first_price"),
            _last_price().alias("last_price"),
            F.sum("quantity").alias("quantity"),
            F.sum(notional()).alias("turnover"),
            bool_or(block_offset.isin(0, 2**block_bits - 1)).alias("touches_edge"),
        )
        .drop("block", "run")
    )
    interior_sweeps = partial_sweeps.filter(~col("touches_edge")).withColumn(
        "price_levels", size("prices").cast("long")
    )
    boundary_sweeps = _merge_partial_sweeps(
        partial_sweeps.filter("touches_edge"), sweep_keys
    )
    return interior_sweeps.unionByName(
        boundary_sweeps, allowMissingColumns=True
    ).select(
        "first_trade_id",
        "last_trade_id",
        "symbol",
        "timestamp",
        "side",
        (col("last_trade_id") - col("first_trade_id") + 1).alias("fills"),
        "price_levels",
        "first_price",
        "last_price",
        "quantity",
        "turnover",
    )


def _merge_partial_sweeps(
    partial_sweeps: DataFrame, sweep_keys: Sequence[str]
) -> DataFrame:
    """Merge partial sweeps with contiguous trade id ranges."""
    id_window = Window.partitionBy(*sweep_keys).orderBy("first_trade_id")
    is_contiguous = (lag("last_trade_id").over(id_window) + 1).eqNullSafe(
        col("first_trade_id")
    )
    # Each partial sweep is exploded to one row per price. Sum only the first row to avoid double counting.
    is_first_row = col("price_no") == 0
    return (
        partial_sweeps.withColumn("starts", ~is_contiguous)
        .withColumn("sweep", count_if("starts").over(id_window))
        .select("*", posexplode("prices").alias("price_no", "price"))
        .groupBy(*sweep_keys, "sweep")
        .agg(
            F.min("first_trade_id").alias("first_trade_id"),
            F.max("last_trade_id").alias("last_trade_id"),
            count_distinct("price").alias("price_levels"),
            min_by("first_price", "first_trade_id").alias("first_price"),
            max_by("last_price", "last_trade_id").alias("last_price"),
            F.sum(when(is_first_row, col("quantity"))).alias("quantity"),
            F.sum(when(is_first_row, col("turnover"))).alias("turnover"),
        )
    )
