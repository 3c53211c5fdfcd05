"""Standard reports on cleaned trades. `sql_reports` has SQL equivalents of the rounded reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tapeline.functions import exact
from tapeline.functions.columns import sql_columns
from tapeline.functions.times import MINUTE, bucket_start
from tapeline.functions.trades import is_positive, side
from tapeline.operators.candles import (
    CANDLE_KEYS,
    CANDLE_VALUES,
    merge_partial_candles,
    minute_parts,
    to_partial_candles,
)

_AMOUNT_COLUMNS = ("price", "quantity")
_EXPONENT_COLUMNS = ("price_exponent", "quantity_exponent")
_SUBTOTAL_EXPRS = {
    "trades": "count(*)",
    "prices": exact.subtotal("price_digits"),
    "quantities": exact.subtotal("quantity_digits"),
}
_TOTAL_EXPRS = {
    "trade_count": "sum(trades)",
    "price_total": exact.total("prices", "price"),
    "quantity_total": exact.total("quantities", "quantity"),
}
_MEAN_PRICE = exact.round_total(exact.mean("price_total", "trade_count"), 4)
_TOTAL_QUANTITY = exact.round_total("quantity_total", 6)


def count_trades_by_symbol(trades: DataFrame) -> DataFrame:
    """Count trades per symbol."""
    return (
        trades.groupBy("symbol").agg(count("*").alias("trade_count")).orderBy("symbol")
    )


def _compute_subtotals(trades: DataFrame, *keys: Column) -> DataFrame:
    return (
        trades.selectExpr("*", *exact.split(*_AMOUNT_COLUMNS))
        .groupBy("symbol", *keys, *_EXPONENT_COLUMNS)
        .agg(
            *sql_columns(
                *exact.notional_subtotals(),
                low="min(price)",
                high="max(price)",
                **_SUBTOTAL_EXPRS,
            )
        )
    )


def _merge_subtotals(subtotals: DataFrame, *keys: str) -> DataFrame:
    """Merge subtotals into one row per key and exponent pair, so a total cannot round them separately."""
    product_cols = [name for name in subtotals.columns if name.startswith("product_")]
    sums = {name: f"sum({name})" for name in (*product_cols, *_SUBTOTAL_EXPRS)}
    return subtotals.groupBy(*keys, *_EXPONENT_COLUMNS).agg(
        *sql_columns(low="min(low)", high="max(high)", **sums)
    )


def compute_shared_subtotals(trades: DataFrame) -> DataFrame:
    """Pre-aggregate trades into a few rows of exact subtotals per symbol and side.

    Pass the result to `compute_symbol_totals`, `turnover` and `side_balance` with `summed=True` to share a single
    scan of the trades.
    """
    return _compute_subtotals(
        trades, side().alias("side"), is_positive().alias("is_positive")
    )


def compute_symbol_totals(trades: DataFrame, summed: bool = False) -> DataFrame:
    """Compute `trade_count`, `low`, `high` and exact price, quantity and notional totals per symbol."""
    subtotals = (
        _merge_subtotals(trades, "symbol") if summed else _compute_subtotals(trades)
    )
    totals = sql_columns(
        low="min(low)",
        high="max(high)",
        notional_total=exact.notional_total(),
        **_TOTAL_EXPRS,
    )
    return subtotals.groupBy("symbol").agg(*totals)


def turnover(trades: DataFrame, summed: bool = False) -> DataFrame:
    """Report trade count, price statistics, quantity and dollar turnover per symbol, by descending turnover."""
    metrics = sql_columns(
        avg_price=_MEAN_PRICE,
        min_price=exact.round_amount("low", 4),
        max_price=exact.round_amount("high", 4),
        total_qty=_TOTAL_QUANTITY,
        volume_usd=exact.round_total("notional_total", 2),
    )
    totals = compute_symbol_totals(
        trades.filter(col("is_positive") if summed else is_positive()), summed
    )
    return totals.select("symbol", "trade_count", *metrics).orderBy(
        desc("volume_usd"), "symbol"
    )


def side_balance(trades: DataFrame, summed: bool = False) -> DataFrame:
    """Report trade count, quantity and mean price per symbol and side. Sides without trades are omitted."""
    keys = ("symbol", "side")
    if summed:
        subtotals = _merge_subtotals(trades, *keys)
    else:
        subtotals = (
            trades.selectExpr("*", *exact.split(*_AMOUNT_COLUMNS))
            .groupBy("symbol", side().alias("side"), *_EXPONENT_COLUMNS)
            .agg(*sql_columns(**_SUBTOTAL_EXPRS))
        )
    return (
        # Range partitioning lets the second aggregation and the final sort share one shuffle.
        subtotals.repartitionByRange(*keys)
        .groupBy(*keys)
        .agg(*sql_columns(**_TOTAL_EXPRS))
        .select(
            *keys,
            "trade_count",
            *sql_columns(total_qty=_TOTAL_QUANTITY, avg_price=_MEAN_PRICE),
        )
        .orderBy(*keys)
    )


def build_symbol_candles(trades: DataFrame, symbol: str) -> DataFrame:
    """Build one-minute candles for a single symbol, ordered by time and with rounded volume."""
    filtered = trades.filter(col("symbol") == symbol).selectExpr(
        "*", *exact.split("quantity")
    )
    partials = minute_parts(
        filtered,
        ["quantity_exponent"],
        *sql_columns(quantities=_SUBTOTAL_EXPRS["quantities"]),
    )
    volume_aggs = sql_columns(quantity_total=_TOTAL_EXPRS["quantity_total"])
    return (
        merge_partial_candles(
            partials.repartitionByRange("minute"), ["minute"], (), *volume_aggs
        )
        .selectExpr(
            "minute",
            "open",
            "high",
            "low",
            "close",
            f"{_TOTAL_QUANTITY} AS volume",
            "trades",
        )
        .orderBy("minute")
    )


def summarize_trades(trades: DataFrame) -> DataFrame:
    """Aggregate trades, including duplicates, into one partial candle per symbol, minute and side.

    The three unrounded reports below share this summary, so the trades are parsed only once.
    """
    partials = to_partial_candles(trades).withColumns(
        {
            "minute": bucket_start("timestamp", MINUTE),
            "side": side(),
            "price_sum": col("price"),
        }
    )
    return merge_partial_candles(partials, [*CANDLE_KEYS, "side"], ["price_sum"])


def compute_symbol_statistics(summary: DataFrame) -> DataFrame:
    """Compute price and quantity statistics per symbol, by descending `price_sum` (which is not turnover)."""
    return (
        summary.groupBy("symbol")
        .agg(
            F.sum("price_sum").alias("price_sum"),
            (F.sum("price_sum") / F.sum("trades")).alias("avg_price"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            F.sum("volume").alias("total_quantity"),
            (F.sum("volume") / F.sum("trades")).alias("avg_quantity"),
            F.sum("trades").alias("trade_count"),
        )
        .orderBy(desc("price_sum"), "symbol")
    )


def compute_side_statistics(summary: DataFrame) -> DataFrame:
    """Compute trade count, quantity and mean price per symbol and side."""
    return (
        summary.groupBy("symbol", "side")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.sum("volume").alias("total_quantity"),
            (F.sum("price_sum") / F.sum("trades")).alias("avg_price"),
        )
        .orderBy("symbol", "side")
    )


def compute_minute_statistics(summary: DataFrame) -> DataFrame:
    """Compute one-minute candles, ordered by symbol and minute."""
    return (
        merge_partial_candles(summary, CANDLE_KEYS)
        .select(*CANDLE_KEYS, *CANDLE_VALUES)
        .orderBy(*CANDLE_KEYS)
    )


def union_statistics(
    by_symbol: DataFrame, by_side: DataFrame, by_minute: DataFrame
) -> DataFrame:
    """Union the three unrounded reports, labeled by a `report` column. Columns that do not apply are null."""
    by_minute = by_minute.withColumnsRenamed(
        {
            "trades": "trade_count",
            "volume": "total_quantity",
            "low": "min_price",
            "high": "max_price",
        }
    )
    return (
        by_symbol.withColumn("report", lit("symbol"))
        .unionByName(
            by_side.withColumn("report", lit("side")), allowMissingColumns=True
        )
        .unionByName(
            by_minute.withColumn("report", lit("minute")), allowMissingColumns=True
        )
        .select(
            *(
                "report",
                "symbol",
                "side",
                "minute",
                "trade_count",
                "total_quantity",
                "price_sum",
            ),
            *("avg_price", "avg_quantity", "min_price", "max_price", "open", "close"),
        )
    )
