"""DuckDB reference queries for `execution`."""

from tapeline.plans import common_sql as common

_QUOTES = """(
    SELECT symbol, timestamp, max(trade_id) AS trade_id, arg_max(price, trade_id) AS price
    FROM stored_trades GROUP BY ALL)"""

TIME_ORDERED_TAPE = f"""
SELECT row_number() OVER (ORDER BY timestamp, trade_id) AS position,
       row_number() OVER (PARTITION BY symbol ORDER BY timestamp, trade_id) AS symbol_position,
       trade_id, symbol, timestamp, price, quantity, {common.SIDE} AS side
FROM stored_trades
"""

RUNNING_DAILY_VWAP = """
SELECT trade_id, symbol, timestamp, price, sum(quantity) OVER so_far AS day_volume,
       sum(price * quantity) OVER so_far AS day_turnover, day_turnover / day_volume AS vwap
FROM stored_trades
WINDOW so_far AS (PARTITION BY symbol, timestamp::DATE ORDER BY timestamp, trade_id)
"""

HOURLY_VWAP_TWAP = """
SELECT symbol, hour, count(*) AS trades, avg(price) AS avg_price, sum(price * quantity) / sum(quantity) AS vwap,
       sum(price * held) / sum(held) AS twap
FROM (
    SELECT *, epoch_ms(coalesce(lead(timestamp) OVER (PARTITION BY symbol, hour ORDER BY timestamp, trade_id),
                                hour + INTERVAL 1 HOUR)) - epoch_ms(timestamp) AS held
    FROM (SELECT *, date_trunc('hour', timestamp) AS hour FROM stored_trades)
)
GROUP BY ALL
"""

TAKER_SWEEPS = f"""
SELECT min(trade_id) AS first_trade_id, max(trade_id) AS last_trade_id, symbol, timestamp, side,
       count(*) AS fills, count(DISTINCT price) AS price_levels, arg_min(price, trade_id) AS first_price,
       arg_max(price, trade_id) AS last_price, sum(quantity) AS quantity, sum(price * quantity) AS turnover
FROM (
    SELECT *, {common.SIDE} AS side,
           trade_id - row_number() OVER (PARTITION BY symbol, timestamp, is_buyer_maker ORDER BY trade_id) AS run
    FROM stored_trades
)
GROUP BY symbol, timestamp, side, run
"""

TRADE_MARKOUTS = f"""
SELECT t.trade_id, t.symbol, {common.SIDE} AS side, t.price,
       if(soon.timestamp > t.timestamp, soon.price, NULL) AS price_5s,
       if(later.timestamp > t.timestamp, later.price, NULL) AS price_60s,
       if(is_buyer_maker, -10000, 10000) * (price_5s - t.price) / t.price AS markout_5s,
       if(is_buyer_maker, -10000, 10000) * (price_60s - t.price) / t.price AS markout_60s
FROM stored_trades t
ASOF JOIN {_QUOTES} soon ON t.symbol = soon.symbol AND t.timestamp + INTERVAL 5 SECOND >= soon.timestamp
ASOF JOIN {_QUOTES} later ON t.symbol = later.symbol AND t.timestamp + INTERVAL 60 SECOND >= later.timestamp
"""

ASOF_CROSS_PRICE = f"""
SELECT t.trade_id, t.symbol, t.timestamp, t.price,
       if(base.timestamp >= t.timestamp - INTERVAL 60 SECOND, base.trade_id, NULL) AS base_trade_id,
       if(base_trade_id IS NULL, NULL, base.price) AS base_price,
       t.price / base_price AS cross_price
FROM stored_trades t
ASOF LEFT JOIN (FROM {_QUOTES} WHERE symbol = 'BTCUSDT') base ON t.timestamp >= base.timestamp
WHERE t.symbol <> 'BTCUSDT'
"""

PEAK_TRADE_RATE = """
SELECT * FROM (
    SELECT symbol, timestamp::DATE AS trade_date, timestamp AS peak_end, count(*) OVER span AS peak_trades,
           sum(price * quantity) OVER span AS peak_turnover,
           count(*) OVER (PARTITION BY symbol, timestamp::DATE) AS day_trades
    FROM stored_trades
    WINDOW span AS (PARTITION BY symbol ORDER BY epoch_ms(timestamp) RANGE 4999 PRECEDING)
)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY peak_trades DESC, peak_end) = 1
"""

EFFECTIVE_SPREAD = """
SELECT symbol, date_trunc('hour', timestamp) AS hour, count(*) AS flips,
       avg(if(is_buyer_maker, -10000, 10000) * (price - previous) / ((price + previous) / 2)) AS spread_bps
FROM (
    SELECT *, lag(price) OVER tape AS previous
    FROM stored_trades
    WINDOW tape AS (PARTITION BY symbol ORDER BY timestamp, trade_id)
    QUALIFY is_buyer_maker <> lag(is_buyer_maker) OVER tape
        AND timestamp <= lag(timestamp) OVER tape + INTERVAL 5 SECOND
)
GROUP BY ALL
"""
