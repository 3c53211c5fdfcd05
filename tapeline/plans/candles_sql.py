"""DuckDB reference queries for `candles`. Recursive calculations are tested against loop implementations instead."""

from tapeline.plans import common_sql as common

MINUTE_CANDLES = f"SELECT * FROM {common.CANDLES}"

CANDLE_ROLLUPS = f"""
SELECT width_minutes, symbol, time_bucket(to_minutes(width_minutes), timestamp) AS bucket_start, {common.OHLCV},
       sum(price * quantity) AS turnover
FROM (SELECT *, unnest([5, 15, 60, 1440]) AS width_minutes FROM stored_trades)
GROUP BY ALL
"""

GAP_FILLED_CANDLES = f"""
WITH candles AS {common.CANDLES}, slots AS (
    SELECT symbol, unnest((SELECT list(DISTINCT minute) FROM candles)) AS slot
    FROM (SELECT DISTINCT symbol FROM candles)
)
SELECT slots.symbol, slot AS minute,
       if(slot = candles.minute, open, close) AS open,
       if(slot = candles.minute, high, close) AS high,
       if(slot = candles.minute, low, close) AS low,
       close,
       if(slot = candles.minute, volume, 0) AS volume,
       if(slot = candles.minute, trades, 0) AS trades,
       slot <> candles.minute AS filled
FROM slots ASOF JOIN candles ON slots.symbol = candles.symbol AND slot >= candles.minute
"""

ROLLING_24H_TICKER = f"""
SELECT symbol, minute, first(open) OVER span AS open, max(high) OVER span AS high, min(low) OVER span AS low,
       close, sum(volume) OVER span AS volume, (sum(trades) OVER span)::BIGINT AS trades,
       sum(turnover) OVER span AS turnover, close / first(open) OVER span - 1 AS change
FROM (
    SELECT symbol, {common.MINUTE} AS minute, {common.OHLCV}, sum(price * quantity) AS turnover
    FROM stored_trades GROUP BY ALL
)
WINDOW span AS (PARTITION BY symbol ORDER BY minute RANGE INTERVAL 1439 MINUTE PRECEDING)
"""

TURNOVER_BARS = f"""
SELECT symbol, (floor(turnover_before)::HUGEINT // 100000)::BIGINT AS bar_no,
       min(timestamp) AS start_time, max(timestamp) AS end_time, {common.OHLCV},
       sum(price * quantity) AS turnover
FROM (
    SELECT *, sum({common.EXACT_NOTIONAL}) OVER (PARTITION BY symbol ORDER BY timestamp, trade_id)
                  - {common.EXACT_NOTIONAL} AS turnover_before
    FROM stored_trades
)
GROUP BY ALL
"""

MOVING_AVERAGE_BANDS = f"""
SELECT symbol, minute, close,
       if(count(*) OVER recent = 20, avg(close) OVER recent, NULL) AS moving_average,
       moving_average + 2 * stddev_pop(close) OVER recent AS upper_band,
       moving_average - 2 * stddev_pop(close) OVER recent AS lower_band
FROM {common.CANDLES}
WINDOW recent AS (PARTITION BY symbol ORDER BY minute ROWS 19 PRECEDING)
"""
