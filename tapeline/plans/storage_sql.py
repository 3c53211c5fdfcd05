"""DuckDB reference queries used to cross-check `storage`."""

from tapeline.plans import common_sql as common

CONVERT_CLEAN_LOG_TO_PARQUET = f"SELECT * FROM {common.EXPORTED_TRADES}"

VERIFY_STORE_ROUNDTRIP = """
SELECT unnest(['jsonl', 'parquet']) AS format, count(*) AS source_rows, count(*) AS copy_rows,
       7 AS column_count, 0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows, true AS types_match,
       min(timestamp) AS first_time, max(timestamp) AS last_time, sum(quantity) AS total_quantity
FROM stored_trades
"""

MERGE_CAPTURE_INTO_STORE = f"""
SELECT {common.FIELDS}, 'store' AS origin FROM stored_trades
UNION ALL
SELECT {common.FIELDS}, 'capture' FROM {common.CLEAN_TRADES} ANTI JOIN stored_trades USING (trade_id)
"""

UPSERT_LATE_CANDLES = f"""
SELECT symbol, {common.MINUTE} AS minute, {common.OHLCV},
       CASE WHEN bool_and(origin = 'store') THEN 'unchanged'
            WHEN bool_and(origin = 'capture') THEN 'inserted'
            ELSE 'updated' END AS status
FROM ({MERGE_CAPTURE_INTO_STORE})
GROUP BY ALL
"""

PARTITION_STORE_BY_DAY = """
SELECT timestamp::DATE AS trade_date, symbol, count(*) AS trades,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       min(trade_id) AS min_trade_id, max(trade_id) AS max_trade_id, sum(quantity) AS total_quantity
FROM stored_trades
GROUP BY ALL
"""

RETIRE_OLD_TRADES = f"""
SELECT 'candle' AS tier, symbol, {common.MINUTE} AS start_time, NULL::BIGINT AS trade_id, {common.OHLCV}
FROM stored_trades WHERE timestamp < '2025-03-02' GROUP BY symbol, start_time
UNION ALL
SELECT 'trade', symbol, timestamp, trade_id, price, price, price, price, quantity, 1
FROM stored_trades WHERE timestamp >= '2025-03-02'
"""
