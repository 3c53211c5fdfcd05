"""DuckDB reference queries for `cleaning`."""

from tapeline.plans import common_sql as common
from tapeline.schemas import RAW_TRADE


def _column_profile_sql(column: str, data_type: str) -> str:
    numeric_expr = column if data_type == "bigint" else "NULL::BIGINT"
    mean_input_expr = f"{column}::INT" if data_type == "boolean" else numeric_expr
    return f"""
    SELECT '{column}' AS column_name, '{data_type}' AS data_type,
           count(*) AS row_count, count(*) - count({column}) AS null_count,
           round(1000 * null_count / row_count) / 10 AS null_pct,
           avg({mean_input_expr}) AS mean, stddev_samp({numeric_expr}) AS std, min({column})::VARCHAR AS min_value,
           quantile_disc({numeric_expr}, 0.25) AS q25, quantile_disc({numeric_expr}, 0.5) AS q50,
           quantile_disc({numeric_expr}, 0.75) AS q75, max({column})::VARCHAR AS max_value
    FROM raw_trades"""


_PARSED_DEDUPLICATED_TRADES = common.add_parsed_fields(
    common.deduplicate_trades("raw_trades")
)

PROFILE_RAW_LOG = " UNION ALL ".join(
    _column_profile_sql(field.name, field.dataType.simpleString())
    for field in RAW_TRADE
)

CLEAN_TRADES = f"SELECT {common.FIELDS} FROM {common.CLEAN_TRADES}"

CLEAN_RAW_LOG = CLEAN_TRADES

SYMBOL_COUNTS = (
    f"SELECT symbol, count(*) AS trade_count FROM {common.CLEAN_TRADES} GROUP BY symbol"
)

DEDUP_TRADES = f"""
SELECT * FROM {common.deduplicate_trades("(SELECT *, count(*) OVER (PARTITION BY trade_id) AS copies FROM raw_trades)")}
"""

DEDUP_BY_SYMBOL_AND_ID = """
SELECT raw_trades.*, copies, versions > 1 AS conflicting
FROM raw_trades JOIN (
    SELECT min(arrival_seq) AS arrival_seq, count(*) AS copies,
           count(DISTINCT (price, quantity, is_buyer_maker, timestamp)) AS versions
    FROM raw_trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    GROUP BY symbol, trade_id
) USING (arrival_seq)
"""

VALIDATE_RAW_STRICTLY = " UNION ALL ".join(
    f"""
    SELECT arrival_seq, '{column}' AS column_name, trade_id, {column}::VARCHAR AS bad_value
    FROM {_PARSED_DEDUPLICATED_TRADES} WHERE {column} IS NOT NULL AND read_{column} IS NULL"""
    for column in ("price", "quantity", "timestamp", "collected_at")
)

CLEANING_AUDIT = f"""
SELECT (SELECT count(*) FROM raw_trades) AS rows_in,
       (SELECT count(*) FROM raw_trades) - count(*) AS duplicates_removed,
       count(*) - count(symbol) AS null_symbol,
       count(*) - count(trade_id) AS null_trade_id,
       count(*) - count(read_price) AS null_price,
       count(*) - count(read_quantity) AS null_quantity,
       count(*) - count(is_buyer_maker) AS null_is_buyer_maker,
       count(*) - count(read_timestamp) AS null_timestamp,
       count(*) - count(read_collected_at) AS null_collected_at,
       null_symbol + null_trade_id + null_price + null_quantity + null_is_buyer_maker + null_timestamp
           + null_collected_at AS null_cells,
       count(*) FILTER (NOT complete) AS null_rows_removed,
       count(*) FILTER (complete) AS rows_after_nulls,
       count(*) FILTER (complete AND least(read_price, read_quantity) <= 0) AS non_positive_removed,
       rows_after_nulls - non_positive_removed AS rows_out
FROM (
    SELECT *, (symbol || trade_id || read_price || read_quantity || is_buyer_maker || read_timestamp
               || read_collected_at) IS NOT NULL AS complete
    FROM {_PARSED_DEDUPLICATED_TRADES}
)
"""

QUARANTINE_REJECTED_TRADES = f"""
SELECT arrival_seq, {common.FIELDS},
       CASE WHEN first_arrival_seq IS NOT NULL THEN 'duplicate'
            WHEN ({common.FIELDS.replace(", ", " || ")}) IS NULL THEN 'null_field'
            WHEN ('' || read_price || read_quantity || read_timestamp || read_collected_at) IS NULL
                THEN 'unreadable'
            WHEN least(read_price, read_quantity) <= 0 THEN 'non_positive' END AS reason,
       first_arrival_seq
FROM (
    SELECT *, nullif(min(arrival_seq) OVER (PARTITION BY trade_id), arrival_seq) AS first_arrival_seq
    FROM {common.add_parsed_fields("raw_trades")}
)
WHERE reason IS NOT NULL
"""

PREVIEW_FIRST_TRADES = f"""
WITH positions AS (
    SELECT 'raw' AS stage, row_number() OVER (ORDER BY arrival_seq) AS position, arrival_seq FROM raw_trades
    UNION ALL
    SELECT 'clean', row_number() OVER (ORDER BY timestamp, trade_id), arrival_seq FROM {common.CLEAN_TRADES}
)
SELECT stage, position::INT AS position, raw_trades.*
FROM positions JOIN raw_trades USING (arrival_seq) WHERE position <= 5
"""

RECOVERABLE_TRADES = f"""
WITH kept AS {common.CLEAN_TRADES}
SELECT *, if(trade_id IN (SELECT trade_id FROM kept), 'id_collision', 'bad_first_copy') AS cause
FROM {common.deduplicate_trades(common.filter_valid_trades("raw_trades"), "symbol, trade_id")}
ANTI JOIN kept USING (symbol, trade_id)
"""
