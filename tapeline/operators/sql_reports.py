"""Spark SQL query runner and standard reports for the trade table. See `functions.exact` for the exact sums."""

from collections.abc import Mapping
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from tapeline.functions import exact

# Temp views are shared across a session's threads, so one must not replace a view while another resolves it.
_TEMP_VIEW_LOCK = Lock()

_SPLIT_TRADES = f"(SELECT *, {', '.join(exact.split('price', 'quantity'))} FROM trades)"


def _build_turnover_sql(condition: str) -> str:
    return f"""
WITH subtotals AS (
    SELECT symbol, price_exponent, quantity_exponent, count(*) AS n, min(price) AS low, max(price) AS high,
           {exact.subtotal("price_digits")} AS prices, {exact.subtotal("quantity_digits")} AS quantities,
           {", ".join(exact.notional_subtotals())}
    FROM {_SPLIT_TRADES}
    WHERE {condition}
    GROUP BY ALL
), totals AS (
    SELECT symbol, sum(n) AS trade_count, min(low) AS low, max(high) AS high,
           {exact.total("prices", "price")} AS price_total,
           {exact.total("quantities", "quantity")} AS quantity_total,
           {exact.notional_total()} AS notional_total
    FROM subtotals
    GROUP BY symbol
)
SELECT symbol, trade_count,
       {exact.round_total(exact.mean("price_total", "trade_count"), 4)} AS avg_price,
       {exact.round_amount("low", 4)} AS min_price,
       {exact.round_amount("high", 4)} AS max_price,
       {exact.round_total("quantity_total", 6)} AS total_qty,
       {exact.round_total("notional_total", 2)} AS volume_usd
FROM totals
"""


TURNOVER = (
    _build_turnover_sql("price > 0 AND quantity > 0")
    + "ORDER BY volume_usd DESC, symbol"
)

# Abbreviated turnover report, which does not filter on quantity.
SHORT_TURNOVER = f"""
SELECT symbol, trade_count, avg_price, volume_usd FROM ({_build_turnover_sql("price > 0")}) ORDER BY volume_usd DESC, symbol
"""

# Here and below, range partitioning lets the second aggregation and the final sort share one shuffle.
SIDE_BALANCE = f"""
WITH subtotals AS (
    SELECT /*+ REPARTITION_BY_RANGE(symbol, side) */
           symbol, IF(is_buyer_maker, 'sell', 'buy') AS side, price_exponent, quantity_exponent, count(*) AS n,
           {exact.subtotal("price_digits")} AS prices, {exact.subtotal("quantity_digits")} AS quantities
    FROM {_SPLIT_TRADES}
    GROUP BY ALL
), totals AS (
    SELECT symbol, side, sum(n) AS trade_count,
           {exact.total("prices", "price")} AS price_total, {exact.total("quantities", "quantity")} AS quantity_total
    FROM subtotals
    GROUP BY symbol, side
)
SELECT symbol, side, trade_count,
       {exact.round_total("quantity_total", 6)} AS total_qty,
       {exact.round_total(exact.mean("price_total", "trade_count"), 4)} AS avg_price
FROM totals
ORDER BY symbol, side
"""

# Pack the microsecond within the minute and the low 37 bits of the id into a long to avoid a sort-based aggregation.
_CANDLES = f"""
WITH placed AS (
    SELECT *, shiftleft(pmod(unix_micros(timestamp), 60000000), 37) + (trade_id & {2**37 - 1}) AS place
    FROM {_SPLIT_TRADES}
    WHERE symbol = :symbol
), parts AS (
    SELECT /*+ REPARTITION_BY_RANGE(minute) */
           date_trunc('MINUTE', timestamp) AS minute, shiftright(trade_id, 37) AS id_band, quantity_exponent,
           min(place) AS first_place, min_by(price, place) AS first_price, max(price) AS high,
           max(place) AS last_place, max_by(price, place) AS last_price, min(price) AS low,
           {exact.subtotal("quantity_digits")} AS quantities, count(*) AS n
    FROM placed
    GROUP BY ALL
), candles AS (
    SELECT minute, max(high) AS high, min(low) AS low, sum(n) AS trades,
           min_by(first_price, (shiftright(first_place, 37), id_band, first_place)) AS open,
           max_by(last_price, (shiftright(last_place, 37), id_band, last_place)) AS close,
           {exact.total("quantities", "quantity")} AS quantity_total
    FROM parts
    GROUP BY minute
)"""

SYMBOL_CANDLES = f"""{_CANDLES}
SELECT minute, open, high, low, close, {exact.round_total("quantity_total", 6)} AS volume, trades
FROM candles ORDER BY minute
"""

SHORT_CANDLES = f"""{_CANDLES}
SELECT minute, open, high, low, close, {exact.to_double("quantity_total")} AS volume FROM candles ORDER BY minute
"""

# SQL statements keyed by CLI report name. The candle reports require the `symbol` parameter.
REPORTS = {
    "turnover": TURNOVER,
    "short-turnover": SHORT_TURNOVER,
    "side-balance": SIDE_BALANCE,
    "candles": SYMBOL_CANDLES,
    "short-candles": SHORT_CANDLES,
}


def run_sql(
    trades: DataFrame, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register `trades` as a temporary view and run a SQL statement against it. Queries are evaluated lazily.

    Values for `:name` markers are bound as parameters, never interpolated into the SQL text.
    """
    with _TEMP_VIEW_LOCK:
        trades.createOrReplaceTempView("trades")
        return trades.sparkSession.sql(statement, args=dict(parameters or {}))
