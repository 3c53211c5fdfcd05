"""Backtest a moving average crossover strategy: stay long while the fast average close is above the slow one.

Candles exist only for minutes in which a symbol traded. Signals are computed at the close and executed at the next
open to avoid look-ahead bias. Each order uses all capital, and any remaining position is sold at the last close.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    inline,
    lag,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from tapeline.functions.columns import alias_columns, integer_divide
from tapeline.operators.candles import minute_candles
from tapeline.operators.indicators import BLOCK_CANDLES
from tapeline.operators.joins import join_lookup
from tapeline.operators.ordered import (
    Running,
    make_daily_slicer,
    add_running_aggregates,
)
from tapeline.scratch import materialize

FAST_SPANS = (5, 10, 20)
SLOW_SPANS = (30, 60, 120)
FEE = 0.001

_PARAMETER_KEYS = ("symbol", "fast_span", "slow_span")


@dataclass(frozen=True)
class BacktestResult:
    """Backtest results per symbol and span pair, with the orders that produced them."""

    results: DataFrame
    orders: DataFrame


def backtest_crossovers(
    trades: DataFrame,
    fast_spans: Sequence[int] = FAST_SPANS,
    slow_spans: Sequence[int] = SLOW_SPANS,
    fee: float = FEE,
) -> BacktestResult:
    """Backtest every (fast, slow) span pair in one pass over the candles.

    `growth` is the ratio of final to initial capital, net of a proportional `fee` on every order. `hold_growth` is
    the buy-and-hold ratio of last close to first open. Equal averages or insufficient history produce no signal.
    """
    if min(*fast_spans, *slow_spans) < 1 or not 0 <= fee < 1:
        raise ValueError("spans must be at least 1, and the fee from 0 to below 1")
    span_pairs = sorted(set(product(fast_spans, slow_spans)))
    candles = materialize(
        minute_candles(trades).select("symbol", "minute", "open", "close")
    )
    symbol_stats = candles.groupBy("symbol").agg(
        F.max("minute").alias("last_minute"),
        (max_by("close", "minute") / min_by("open", "minute")).alias("hold_growth"),
    )
    orders = materialize(
        _generate_orders(
            join_lookup(_with_holdings(candles, span_pairs), symbol_stats, ["symbol"]),
            span_pairs,
        )
    )

    is_buy = col("side") == "buy"
    log_gain = when(is_buy, -log("price")).otherwise(log("price")) + math.log1p(-fee)
    performance = orders.groupBy(*_PARAMETER_KEYS).agg(
        count_if(is_buy).alias("round_trips"), exp(F.sum(log_gain)).alias("growth")
    )
    results = (
        symbol_stats.select(
            "symbol",
            "hold_growth",
            inline(array(*(_parameter_struct(*pair) for pair in span_pairs))),
        )
        .join(performance, list(_PARAMETER_KEYS), "left")
        .fillna({"round_trips": 0, "growth": 1.0})
        .select(*_PARAMETER_KEYS, "round_trips", "growth", "hold_growth")
    )
    return BacktestResult(results, orders)


def _parameter_struct(fast: int, slow: int, **extra_fields: Column) -> Column:
    return struct(
        *alias_columns({"fast_span": lit(fast), "slow_span": lit(slow), **extra_fields})
    )


def _with_holdings(
    candles: DataFrame, span_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Add position flags per span pair for the current candle (`holds`) and the previous candle (`held`)."""
    spans = sorted({span for pair in span_pairs for span in pair})
    overlap = spans[-1] + 1
    block_size = max(BLOCK_CANDLES, overlap)
    primary_block = integer_divide("count", block_size)
    block_window = Window.partitionBy("symbol", "block").orderBy("count")
    scaled_close = (col("close").try_cast("decimal(28,8)") * 10**8).cast(
        "decimal(28,0)"
    )
    close_cols = {"rough": col("close"), "exact": scaled_close}
    rolling_sums = {
        f"{name}_{span}": F.sum(name).over(block_window.rowsBetween(1 - span, 0))
        for name, span in product(close_cols, spans)
    }

    def build_signal(fast: int, slow: int) -> Column:
        approx_diff, exact_diff = (
            slow * col(f"{name}_{fast}") - fast * col(f"{name}_{slow}")
            for name in close_cols
        )
        # Use doubles for their range, and fall back to decimals for precision when the averages are nearly equal.
        exceeds_tolerance = F.abs(approx_diff) > 1e-12 * slow * col(f"rough_{fast}")
        is_above = coalesce(
            when(exceeds_tolerance, approx_diff > 0), exact_diff > 0, lit(False)
        )
        return (col("count") >= max(fast, slow)) & is_above

    return (
        add_running_aggregates(
            candles,
            ["symbol"],
            ["minute"],
            make_daily_slicer("minute"),
            count=Running("sum", lit(1)),
        )
        .withColumns(close_cols)
        # Replicate each block's last candles into the next block so that its windows have a full lookback.
        .withColumn(
            "block",
            explode(
                sequence(
                    primary_block, integer_divide(col("count") + overlap, block_size)
                )
            ),
        )
        .withColumns(rolling_sums)
        .withColumn("signals", array(*(build_signal(*pair) for pair in span_pairs)))
        .withColumns(
            {
                "holds": lag("signals").over(block_window),
                "held": lag("signals", 2).over(block_window),
            }
        )
        .filter(col("block") == primary_block)
        .select(*candles.columns, "holds", "held")
    )


def _generate_orders(
    holdings: DataFrame, span_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    positions = [
        _parameter_struct(
            *pair, **{name: col(name)[i].eqNullSafe(True) for name in ("holds", "held")}
        )
        for i, pair in enumerate(span_pairs)
    ]
    is_long = col("holds")
    signal_order = struct(
        when(is_long, "buy").otherwise("sell").alias("side"), col("open").alias("price")
    )
    liquidation_order = struct(lit("sell").alias("side"), col("close").alias("price"))
    is_last = col("minute") == col("last_minute")
    orders = array(
        when(is_long != col("held"), signal_order),
        when(is_long & is_last, liquidation_order),
    )
    return holdings.select(
        "symbol", "minute", "last_minute", "open", "close", inline(array(*positions))
    ).select(*_PARAMETER_KEYS, "minute", inline(array_compact(orders)))
