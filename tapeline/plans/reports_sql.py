"""DuckDB reference queries used to cross-check `reports`."""

from tapeline.plans import common_sql as common

# Round the mean price half up to four decimals with integer arithmetic, since DuckDB divides decimals as doubles.
_MEAN_PRICE = f"((sum({common.EXACT_PRICE}) * 100000000)::HUGEINT // count(*) + 5000) // 10000 / 10000"

_SYMBOL_STATISTICS = """
    symbol, sum(price) AS price_sum, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
    sum(quantity) AS total_quantity, avg(quantity) AS avg_quantity, count(*) AS trade_count"""


def _binned_trades_sql(partition_keys: str) -> str:
    return f"""(
        SELECT *, timestamp::DATE AS trade_date,
               min(price) OVER (PARTITION BY {partition_keys}) AS lo, max(price) OVER (PARTITION BY {partition_keys}) AS hi,
               if(hi = lo, 0, least(floor((price - lo) / (hi - lo) * 30), 29))::INT AS bin
        FROM stored_trades)"""


AGGREGATE_CLEAN_LOG = f"""
WITH trades AS {common.EXPORTED_TRADES}
SELECT report, symbol, side, minute, trade_count, total_quantity, price_sum, avg_price, avg_quantity,
       min_price, max_price, open, close
FROM (
    SELECT 'symbol' AS report, {_SYMBOL_STATISTICS} FROM trades GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'side' AS report, symbol, {common.SIDE} AS side, count(*) AS trade_count,
           sum(quantity) AS total_quantity, avg(price) AS avg_price
    FROM trades GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'minute' AS report, symbol, minute, trades AS trade_count, volume AS total_quantity,
           low AS min_price, high AS max_price, open, close
    FROM {common.candles("trades")}
)
"""

SYMBOL_STATS = f"SELECT {_SYMBOL_STATISTICS} FROM stored_trades GROUP BY symbol"

SYMBOL_TURNOVER = f"""
SELECT symbol, count(*) AS trade_count, {_MEAN_PRICE} AS avg_price,
       round(min({common.EXACT_PRICE}), 4)::DOUBLE AS min_price,
       round(max({common.EXACT_PRICE}), 4)::DOUBLE AS max_price,
       round(sum({common.EXACT_QUANTITY}), 6)::DOUBLE AS total_qty,
       round(sum({common.EXACT_NOTIONAL}), 2)::DOUBLE AS volume_usd
FROM stored_trades WHERE price > 0 AND quantity > 0
GROUP BY symbol
"""

ANALYSE_STORE_WITH_SQL = SYMBOL_TURNOVER

SIDE_BALANCE = f"""
SELECT symbol, {common.SIDE} AS side, count(*) AS trade_count,
       round(sum({common.EXACT_QUANTITY}), 6)::DOUBLE AS total_qty, {_MEAN_PRICE} AS avg_price
FROM stored_trades
GROUP BY ALL
"""

SQL_SIDE_BALANCE = SIDE_BALANCE

OHLCV_FOR_SYMBOL = f"""
SELECT minute, open, high, low, close, exact_volume AS volume, trades
FROM (
    SELECT {common.MINUTE} AS minute, {common.OHLCV},
           round(sum({common.EXACT_QUANTITY}), 6)::DOUBLE AS exact_volume
    FROM stored_trades WHERE symbol = 'BTCUSDT' GROUP BY ALL
)
"""

SYMBOL_CANDLES_SQL = OHLCV_FOR_SYMBOL

DESCRIBE_BY_SYMBOL = """
SELECT symbol, measure, count(*) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_disc(value, 0.25) AS q25, quantile_disc(value, 0.5) AS q50,
       quantile_disc(value, 0.75) AS q75, max(value) AS max_value
FROM (UNPIVOT stored_trades ON price, quantity INTO NAME measure VALUE value)
GROUP BY ALL
"""

BUILD_CHART_TABLES = f"""
SELECT symbol, count(*) AS trade_count,
       round(sum({common.EXACT_NOTIONAL}), 2)::DOUBLE AS volume_usd,
       round(sum({common.EXACT_QUANTITY}), 4)::DOUBLE AS total_qty,
       format('${{:,}}', round_even(volume_usd, 0)::BIGINT) AS volume_label,
       count(*) / (SELECT count(*) FROM stored_trades) AS trade_share
FROM stored_trades
GROUP BY symbol
"""

PRICE_HISTOGRAM = f"""
SELECT symbol, bin, lo + (hi - lo) * bin / 30 AS bin_lo, lo + (hi - lo) * (bin + 1) / 30 AS bin_hi,
       count(*) AS trades
FROM {_binned_trades_sql("symbol")}
GROUP BY ALL
"""

VOLUME_PROFILE = f"""
SELECT symbol, trade_date, bin, bin_lo, bought::DOUBLE AS buy_qty, sold::DOUBLE AS sell_qty,
       row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bought + sold DESC, bin) = 1 AS is_peak
FROM (
    SELECT symbol, trade_date, bin, lo + (hi - lo) * bin / 30 AS bin_lo,
           sum(if(is_buyer_maker, 0, {common.EXACT_QUANTITY})) AS bought,
           sum(if(is_buyer_maker, {common.EXACT_QUANTITY}, 0)) AS sold
    FROM {_binned_trades_sql("symbol, timestamp::DATE")} GROUP BY ALL
)
"""

CHART_LINE_DOWNSAMPLE = """
SELECT trade_id, symbol, pixel, timestamp, price
FROM (
    SELECT *, epoch_ms(timestamp) AS t, epoch_ms(min(timestamp) OVER ()) AS lo,
           epoch_ms(max(timestamp) OVER ()) AS hi, ((t - lo) * 500 // (hi - lo + 1))::INT AS pixel
    FROM stored_trades
)
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY symbol, pixel ORDER BY timestamp, trade_id),
    row_number() OVER (PARTITION BY symbol, pixel ORDER BY timestamp DESC, trade_id DESC),
    row_number() OVER (PARTITION BY symbol, pixel ORDER BY price, timestamp, trade_id),
    row_number() OVER (PARTITION BY symbol, pixel ORDER BY price DESC, timestamp, trade_id)
)
"""
