"""Cumulative trade-level metrics, computed in timestamp and trade ID order."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    repeat,
    right,
    struct,
    when,
    zeroifnull,
)

from tapeline.functions import exact
from tapeline.functions.columns import integer_divide
from tapeline.functions.times import MINUTE, bucket_start, utc_date
from tapeline.functions.trades import notional, side
from tapeline.operators.candles import (
    CANDLE_KEYS,
    CANDLE_VALUES,
    merge_partial_candles,
    to_partial_candles,
)
from tapeline.operators.joins import join_lookup
from tapeline.operators.ordered import (
    SLICE,
    Running,
    make_daily_slicer,
    make_balanced_slicer,
    add_running_aggregates,
)
from tapeline.schemas import TRADE_ORDER
from tapeline.scratch import materialize

# Number of sub-cent decimal places in the product of two amounts.
_CENT_DECIMALS = 2 * exact.AMOUNT_SCALE - 2


def add_tape_positions(trades: DataFrame) -> DataFrame:
    """Return each trade with its side and 1-based row numbers: `position` overall, `symbol_position` per symbol."""
    sliced = trades.transform(make_balanced_slicer(trades, TRADE_ORDER))
    slice_counts = sliced.groupBy(SLICE, "symbol").count()
    # Offset rows hold the trade count of all preceding slices: one row per slice, and one per slice and symbol.
    # An unpartitioned window is safe here because its input has only one row per slice.
    preceding_slices = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    global_offsets = (
        slice_counts.groupBy(SLICE)
        .agg(F.sum("count").alias("count"))
        .select(SLICE, F.sum("count").over(preceding_slices).alias("position"))
    )
    symbol_offsets = slice_counts.select(
        SLICE,
        "symbol",
        F.sum("count")
        .over(preceding_slices.partitionBy("symbol"))
        .alias("symbol_position"),
    )
    # Both windows share a single shuffle by slice. Offset rows have null timestamps, so they sort first.
    running_window = Window.orderBy(*TRADE_ORDER).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        sliced.withColumns({"position": lit(1), "symbol_position": lit(1)})
        .unionByName(global_offsets, allowMissingColumns=True)
        .unionByName(symbol_offsets, allowMissingColumns=True)
        .withColumn(
            "position", F.sum("position").over(running_window.partitionBy(SLICE))
        )
        .withColumn(
            "symbol_position",
            F.sum("symbol_position").over(running_window.partitionBy(SLICE, "symbol")),
        )
        .filter(isnotnull("timestamp"))
        .withColumn("side", side())
        .select(
            "position",
            "symbol_position",
            "trade_id",
            "symbol",
            "timestamp",
            "price",
            "quantity",
            "side",
        )
    )


def compute_running_vwap(trades: DataFrame) -> DataFrame:
    """Return each trade with its symbol's cumulative volume, turnover and VWAP since midnight UTC."""
    running_totals = add_running_aggregates(
        trades.withColumn("day", utc_date("timestamp")),
        ["symbol", "day"],
        TRADE_ORDER,
        make_balanced_slicer(trades, TRADE_ORDER),
        day_volume=Running("sum", "quantity"),
        day_turnover=Running("sum", notional()),
    )
    return running_totals.select(
        "trade_id", "symbol", "timestamp", "price", "day_volume", "day_turnover"
    ).withColumn("vwap", col("day_turnover") / col("day_volume"))


def _with_cents(trades: DataFrame) -> DataFrame:
    """Add the exact notional, split into whole `cents` (null on decimal overflow) and sub-cent `fraction` digits."""
    product = col("price_digits").cast("decimal(18,0)") * col("quantity_digits").cast(
        "decimal(18,0)"
    )
    trailing_zeros = repeat(
        lit("0"),
        col("price_exponent") + col("quantity_exponent") + 2 * exact.AMOUNT_SCALE,
    )
    return (
        trades.selectExpr("*", *exact.split("price", "quantity"))
        .withColumn(
            "digits",
            concat(lit("0" * _CENT_DECIMALS), product.cast("string"), trailing_zeros),
        )
        .select(
            *trades.columns,
            left("digits", length("digits") - _CENT_DECIMALS)
            .try_cast("decimal(38,0)")
            .alias("cents"),
            right("digits", lit(_CENT_DECIMALS))
            .cast("long")
            .cast("decimal(20,0)")
            .alias("fraction"),
        )
    )


def turnover_bars(trades: DataFrame, dollars: float = 100_000) -> DataFrame:
    """Aggregate trades into bars of approximately `dollars` in turnover each.

    A trade's `bar_no` is the exact cumulative turnover before it, floor-divided by `dollars`. Trades are not split
    across bars, so a large trade can leave gaps in the numbering. Once the bar number overflows a long, all
    remaining trades go into a final bar with a null `bar_no`.
    """
    bar_cents, remainder = divmod(Decimal(str(dollars)) * 100, 1)
    if bar_cents < 1 or remainder:
        raise ValueError(
            f"a bar must hold a positive amount in whole cents, not {dollars}"
        )
    overflow_threshold_cents = lit(Decimal(int(bar_cents) * 2**63))
    running_totals = add_running_aggregates(
        _with_cents(trades),
        ["symbol"],
        TRADE_ORDER,
        make_balanced_slicer(trades, TRADE_ORDER),
        cents=Running("sum", least("cents", overflow_threshold_cents)).before(),
        fraction=Running("sum", "fraction").before(),
    )
    prior_cents = zeroifnull(
        col("cents") + integer_divide("fraction", 10**_CENT_DECIMALS)
    )
    bar_no = when(
        prior_cents < overflow_threshold_cents,
        integer_divide(prior_cents, int(bar_cents)),
    )
    trades_with_bar = running_totals.withColumns(
        {"bar_no": bar_no, "turnover": notional()}
    )
    return merge_partial_candles(
        to_partial_candles(trades_with_bar), ["symbol", "bar_no"], ["turnover"]
    ).select(
        "symbol",
        "bar_no",
        col("first.timestamp").alias("start_time"),
        col("last.timestamp").alias("end_time"),
        *CANDLE_VALUES,
        "turnover",
    )


def _find_trough_candidates(trades: DataFrame) -> DataFrame:
    """Return the trades in minutes that could contain their symbol's maximum drawdown, with their `earlier_peak`.

    The drawdown at a minute's low has a lower bound, measured from the peak of the preceding minutes, and an upper
    bound, which assumes that the minute's own high came first. These bounds prune nearly all minutes, which avoids
    shuffling their trades.
    """
    minute_trades = trades.select(
        "symbol",
        *TRADE_ORDER,
        "price",
        bucket_start("timestamp", MINUTE).alias("minute"),
    )
    price_ranges = minute_trades.groupBy(*CANDLE_KEYS).agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    earlier_peak = Running("max", "high").before()
    minutes = add_running_aggregates(
        materialize(price_ranges),
        ["symbol"],
        ["minute"],
        make_daily_slicer("minute"),
        earlier_peak=earlier_peak,
    )
    lower_bound = zeroifnull(1 - col("low") / col("earlier_peak"))
    upper_bound = 1 - col("low") / greatest("earlier_peak", "high")
    candidate_minutes = (
        minutes.join(
            minutes.groupBy("symbol").agg(F.max(lower_bound).alias("certain_fall")),
            "symbol",
        )
        .filter(upper_bound >= col("certain_fall"))
        .select(*CANDLE_KEYS, "earlier_peak")
    )
    return materialize(join_lookup(minute_trades, candidate_minutes, CANDLE_KEYS))


def compute_max_drawdown(trades: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery time. Ties go to the earliest trough.

    If a symbol's price never falls, its first trade is returned with a drawdown of 0 and a null recovery time.
    """
    candidates = _find_trough_candidates(trades)
    running_peak = Running("max", greatest("price", "earlier_peak"))
    trades_with_peak = add_running_aggregates(
        candidates,
        ["symbol"],
        TRADE_ORDER,
        make_balanced_slicer(candidates, TRADE_ORDER),
        peak_price=running_peak,
    )
    trough_struct = struct(
        (-(1 - col("price") / col("peak_price"))).alias("negated_drawdown"),
        col("timestamp").alias("trough_time"),
        col("trade_id").alias("trough_id"),
        col("price").alias("trough_price"),
        "peak_price",
    )
    troughs = (
        trades_with_peak.groupBy("symbol")
        .agg(F.min(trough_struct).alias("trough"))
        .select("symbol", "trough.*")
    )

    is_after_trough = struct(*TRADE_ORDER) > struct("trough_time", "trough_id")
    return (
        join_lookup(trades, troughs, ["symbol"])
        .filter(col("price") >= col("peak_price"))
        .withColumn("drawdown", F.abs("negated_drawdown"))
        .groupBy("symbol", "drawdown", "peak_price", "trough_time", "trough_price")
        .agg(
            F.min("timestamp").alias("peak_time"),
            F.min(
                when(is_after_trough & (col("drawdown") > 0), col("timestamp"))
            ).alias("recovery_time"),
        )
        .select(
            "symbol",
            "drawdown",
            "peak_time",
            "peak_price",
            "trough_time",
            "trough_price",
            "recovery_time",
        )
    )
