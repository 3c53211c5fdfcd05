"""DuckDB reference queries for `live`: each stream's final output must match the batch result."""

from tapeline.plans import common_sql as common

STREAM_CLEAN_TO_STORE = (
    f"SELECT {common.FIELDS} FROM {common.cleaned(common.FEED_TRADES)}"
)

STREAM_LIVE_CANDLES = f"SELECT * FROM {common.candles(common.CLEAN_TRADES)}"

STREAM_SYMBOL_TICKER = f"""
SELECT symbol, last(price ORDER BY timestamp, trade_id) AS last_price, max(timestamp) AS last_time,
       last(trade_id ORDER BY timestamp, trade_id) AS last_trade_id, count(*) AS trade_count,
       min(price) AS min_price, max(price) AS max_price, sum(quantity) AS total_qty,
       sum(price * quantity) AS volume_usd
FROM {common.CLEAN_TRADES}
GROUP BY symbol
"""

STREAM_SLIDING_SIDE_BALANCE = f"""
SELECT symbol, {common.MINUTE} - to_minutes(back) AS window_start,
       count(*) FILTER (NOT is_buyer_maker) AS buy_trades, count(*) FILTER (is_buyer_maker) AS sell_trades,
       sum(if(is_buyer_maker, 0, quantity)) AS buy_qty, sum(if(is_buyer_maker, quantity, 0)) AS sell_qty,
       buy_qty / sum(quantity) AS buy_share
FROM (SELECT *, unnest(range(5)) AS back FROM stored_trades)
GROUP BY 1, 2
"""

STREAM_FEED_SESSIONS = """
WITH marked AS (
    SELECT feed, received_at,
           received_at > lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) + INTERVAL 5 MINUTE AS starts
    FROM feed_messages
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY feed ORDER BY received_at) AS session_no FROM marked
)
SELECT feed, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS messages
FROM numbered
GROUP BY feed, session_no
"""

STREAM_PRICE_JUMP_ALERTS = f"""
SELECT arrival_seq, symbol, trade_id, timestamp, price,
       lag(price) OVER (PARTITION BY symbol ORDER BY arrival_seq) AS previous_price,
       price / previous_price - 1 AS change
FROM {common.CLEAN_TRADES}
QUALIFY abs(change) > 0.01
"""

STREAM_LATE_TRADES = f"""
SELECT arrival_seq, symbol, trade_id, read_timestamp AS timestamp,
       max(read_timestamp) OVER (PARTITION BY symbol ORDER BY arrival_seq) AS newest_time,
       epoch_ms(newest_time) - epoch_ms(read_timestamp) AS lateness_ms
FROM {common.add_parsed_fields("raw_trades")}
WHERE symbol IS NOT NULL AND read_timestamp IS NOT NULL
QUALIFY lateness_ms > 60000
"""

STREAM_LARGE_TRADE_FOLLOWUPS = """
SELECT big.trade_id, big.symbol, big.timestamp, big.price * big.quantity AS notional,
       count(later.trade_id) AS followers,
       coalesce(sum(later.quantity) FILTER (NOT later.is_buyer_maker), 0) AS buy_qty,
       coalesce(sum(later.quantity) FILTER (later.is_buyer_maker), 0) AS sell_qty
FROM stored_trades big
LEFT JOIN stored_trades later ON later.symbol = big.symbol
    AND later.timestamp > big.timestamp AND later.timestamp <= big.timestamp + INTERVAL 60 SECOND
WHERE big.price * big.quantity >= 10000
GROUP BY ALL
"""
