"""DuckDB reference queries used to cross-check `quality`."""

from tapeline.plans import common_sql as common


def _reconciliation_input_sql(source: str) -> str:
    valid_sql = f"(FROM {source} WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND {common.IS_VALID_EPOCH_MILLIS})"
    return f"""(
        SELECT symbol, trade_id, timestamp, (price, quantity, is_buyer_maker, timestamp) AS logged
        FROM {common.deduplicate_trades(valid_sql, "symbol, trade_id")})"""


RECONCILE_FEED_WITH_LOG = f"""
SELECT symbol, date_trunc('hour', epoch_ms(coalesce(log.timestamp, feed.timestamp)))::TIMESTAMPTZ AS hour,
       count(*) FILTER (feed.logged IS NOT DISTINCT FROM log.logged) AS agreeing,
       count(feed.timestamp + log.timestamp) - agreeing AS differing,
       count(*) - count(log.timestamp) AS feed_only,
       count(*) - count(feed.timestamp) AS log_only
FROM {_reconciliation_input_sql(common.FEED_TRADES)} feed FULL JOIN {_reconciliation_input_sql("raw_trades")} log USING (symbol, trade_id)
GROUP BY 1, 2
"""

TRADE_ID_GAPS = """
SELECT symbol, lag(trade_id) OVER by_id + 1 AS first_missing_id, trade_id - 1 AS last_missing_id,
       trade_id - first_missing_id AS missing, lag(timestamp) OVER by_id AS time_before, timestamp AS time_after
FROM stored_trades
WINDOW by_id AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY missing > 0
"""

TRADE_ID_COLLISIONS = """
SELECT symbol AS lost_symbol, kept_symbol, count(DISTINCT trade_id) AS lost_trades,
       min(trade_id) AS min_trade_id, max(trade_id) AS max_trade_id
FROM (
    SELECT *, first(symbol) OVER (PARTITION BY trade_id ORDER BY arrival_seq) AS kept_symbol
    FROM raw_trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
)
WHERE symbol <> kept_symbol
GROUP BY ALL
"""

INGEST_LATENCY = f"""
SELECT symbol, date_trunc('hour', read_collected_at) AS hour, count(*) AS row_count, min(ms) AS min_ms,
       quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms, quantile_disc(ms, 0.99) AS p99_ms,
       max(ms) AS max_ms, count(*) FILTER (ms <= -1000) AS clock_skew_rows
FROM (
    SELECT *, epoch_ms(read_collected_at) - epoch_ms(read_timestamp) AS ms
    FROM {common.add_parsed_fields("raw_trades")}
)
WHERE symbol IS NOT NULL AND ms IS NOT NULL
GROUP BY ALL
"""

FEED_HEALTH = f"""
WITH delivered AS (
    SELECT feed, received_at, if({common.IS_TRADE_MESSAGE}, symbol, NULL) AS traded,
           epoch_us(received_at)
               - epoch_us(lag(received_at) OVER (PARTITION BY feed ORDER BY received_at)) AS silence
    FROM {common.MESSAGES}
)
SELECT feed, symbol, count(received_at) AS messages, count(traded) AS accepted, messages - accepted AS rejected,
       count(*) FILTER (traded <> symbol) AS wrong_symbol, min(received_at) AS first_received,
       max(received_at) AS last_received, max(silence) AS longest_silence_us
FROM delivered FULL JOIN subscriptions USING (feed)
GROUP BY 1, 2
"""

PRICE_SPIKES = f"""
SELECT trade_id, symbol, timestamp, price, quantile_disc(price, 0.5) OVER same_minute AS median_price,
       price / median_price - 1 AS deviation, count(*) OVER same_minute AS minute_trades
FROM stored_trades
WINDOW same_minute AS (PARTITION BY symbol, {common.MINUTE})
QUALIFY minute_trades >= 3 AND abs(deviation) > 0.01
"""

COLLECTOR_DOWNTIME = """
SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_since, received_at AS resumed_at,
       epoch_us(resumed_at) - epoch_us(silent_since) AS silence_us
FROM feed_messages
QUALIFY silence_us > 60000000
"""

UNLISTED_SYMBOLS = """
WITH unlisted AS (
    SELECT symbol, count(*) AS row_count,
           [if(unicode(c) > 65280, chr(unicode(c) - 65248), c) FOR c IN string_split(symbol, '')] AS characters
    FROM raw_trades WHERE symbol NOT IN (SELECT symbol FROM subscriptions)
    GROUP BY symbol
)
SELECT symbol, row_count,
       (SELECT min(listed.symbol) FROM subscriptions listed
        WHERE upper(trim(listed.symbol)) = upper(trim(array_to_string(characters, '')))) AS likely_meant
FROM unlisted
"""
