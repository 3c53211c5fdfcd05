"""DuckDB reference queries used to cross-check `market`."""

from tapeline.plans import common_sql as common

DAILY_MARKET_SUMMARY = f"""
SELECT symbol, trade_date, close, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
       close / previous_close - 1 AS change, trades, turnover,
       turnover / sum(turnover) OVER (PARTITION BY trade_date) AS market_share, bought / turnover AS buy_share
FROM (
    SELECT symbol, timestamp::DATE AS trade_date, {common.OHLCV}, sum(price * quantity) AS turnover,
           sum(if(is_buyer_maker, 0, price * quantity)) AS bought
    FROM stored_trades GROUP BY ALL
)
"""

HOURLY_TURNOVER_LEADERS = f"""
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY hour ORDER BY total DESC, symbol))::INT AS place
    FROM (
        SELECT date_trunc('hour', timestamp) AS hour, symbol, sum({common.EXACT_NOTIONAL}) AS total, count(*) AS n
        FROM stored_trades GROUP BY ALL
    )
)
SELECT this.hour, this.symbol, this.total::DOUBLE AS turnover, this.place AS turnover_rank,
       earlier.place AS previous_rank,
       this.total / sum(this.total) OVER (PARTITION BY this.hour) AS turnover_share,
       this.n / sum(this.n) OVER (PARTITION BY this.hour) AS trade_share
FROM ranked this
LEFT JOIN ranked earlier ON this.symbol = earlier.symbol AND this.hour = earlier.hour + INTERVAL 1 HOUR
"""

LARGEST_TRADES = f"""
SELECT symbol, trade_date,
       (row_number() OVER (PARTITION BY symbol, trade_date ORDER BY notional DESC, trade_id))::INT AS size_rank,
       trade_id, timestamp, {common.SIDE} AS side, notional,
       notional / sum(notional) OVER (PARTITION BY symbol, trade_date) AS day_share
FROM (SELECT *, timestamp::DATE AS trade_date, price * quantity AS notional FROM stored_trades)
QUALIFY size_rank <= 10
"""

ORDER_FLOW_IMBALANCE = f"""
SELECT symbol, minute, bought::DOUBLE AS buy_qty, sold::DOUBLE AS sell_qty, (bought - sold)::DOUBLE AS delta,
       (bought - sold) / nullif(bought + sold, 0) AS imbalance,
       (sum(bought - sold) OVER (PARTITION BY symbol ORDER BY minute))::DOUBLE AS cumulative_delta
FROM (
    SELECT symbol, {common.MINUTE} AS minute, sum(if(is_buyer_maker, 0, {common.EXACT_QUANTITY})) AS bought,
           sum(if(is_buyer_maker, {common.EXACT_QUANTITY}, 0)) AS sold
    FROM stored_trades GROUP BY ALL
)
"""

MAX_DRAWDOWN = """
WITH falls AS (
    SELECT *, max(price) OVER tape AS peak, row_number() OVER tape AS place, 1 - price / peak AS drawdown
    FROM stored_trades
    WINDOW tape AS (PARTITION BY symbol ORDER BY timestamp, trade_id)
), troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, place) = 1
)
SELECT symbol, trough.drawdown, min(other.timestamp) FILTER (other.price = trough.peak) AS peak_time,
       trough.peak AS peak_price, trough.timestamp AS trough_time, trough.price AS trough_price,
       min(other.timestamp) FILTER (
           trough.drawdown > 0 AND other.place > trough.place AND other.price >= trough.peak) AS recovery_time
FROM troughs trough JOIN falls other USING (symbol)
GROUP BY ALL
"""

REALIZED_VOLATILITY = f"""
SELECT symbol, date_trunc('hour', minute) AS hour, count(*) AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility, max(abs(log_return)) AS largest_move
FROM {common.RETURNS}
GROUP BY ALL
"""

RETURN_CORRELATIONS = f"""
WITH moves AS {common.RETURNS}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM moves a JOIN moves b ON a.minute = b.minute AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 10
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE pairs AS (
    SELECT symbol_a, symbol_b FROM ({RETURN_CORRELATIONS}) WHERE shared_minutes >= 30 AND correlation >= 0.6
), edges AS (
    SELECT symbol_a AS symbol, symbol_b AS other FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs
), reached(symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM stored_trades
    UNION
    SELECT reached.symbol, other FROM reached JOIN edges ON member = edges.symbol
)
SELECT symbol, min(member) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM edges WHERE edges.symbol = reached.symbol) AS links
FROM reached
GROUP BY symbol
"""
