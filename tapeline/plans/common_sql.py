"""Shared SQL fragments for the DuckDB reference queries.

The queries favour readability over performance. They require the archive tables to be registered as views and the
session time zone to be UTC.
"""

FIELDS = "symbol, trade_id, price, quantity, is_buyer_maker, timestamp, collected_at"
SIDE = "CASE WHEN is_buyer_maker THEN 'sell' ELSE 'buy' END"
MINUTE = "date_trunc('minute', timestamp)"
IS_VALID_EPOCH_MILLIS = "timestamp BETWEEN 0 AND 253402300799999"
EXACT_PRICE = "price::DECIMAL(19, 8)"
EXACT_QUANTITY = "quantity::DECIMAL(19, 8)"
EXACT_NOTIONAL = f"{EXACT_PRICE} * {EXACT_QUANTITY}"

OHLCV = """
    first(price ORDER BY timestamp, trade_id, price) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY timestamp, trade_id, price) AS close,
    sum(quantity) AS volume,
    count(*) AS trades"""

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
}
_FIELD_NAMES = FIELDS.split(", ")
_RAW_TYPES = ("VARCHAR", "BIGINT", "VARCHAR", "VARCHAR", "BOOLEAN", "BIGINT", "VARCHAR")
_EXPORT_TYPES = (
    "VARCHAR",
    "BIGINT",
    "DOUBLE",
    "DOUBLE",
    "BOOLEAN",
    "VARCHAR",
    "VARCHAR",
)


def _parse_json_records(
    table: str, json_column: str, keys: list[str], types: tuple[str, ...]
) -> str:
    """Build a subquery that parses `json_column` into fields, its JSON type (`kind`) and `bad_key`.

    `bad_key` is the first key whose value has the wrong type.
    """
    type_checks = " ".join(
        f"WHEN json_type(doc, '$.{key}') NOT IN ('NULL', {_JSON_TYPES[sql_type]}) THEN '{key}'"
        for key, sql_type in zip(keys, types)
    )
    field_exprs = ", ".join(
        f"TRY_CAST(doc ->> '$.{key}' AS {sql_type}) AS {name}"
        for key, sql_type, name in zip(keys, types, _FIELD_NAMES)
    )
    return f"""(
        SELECT *, json_type(doc) AS kind, CASE {type_checks} END AS bad_key, {field_exprs}
        FROM (SELECT *, CASE WHEN json_valid({json_column}) THEN {json_column} END AS doc FROM {table}))"""


def _parse_number(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({column} AS DOUBLE)) THEN TRY_CAST({column} AS DOUBLE) END"""


def _parse_timestamp(column: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS TIMESTAMPTZ) END"


_RECEIPT_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ"
_EXPORT_TIME_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?"


def add_parsed_fields(raw_trades: str) -> str:
    """Build a subquery that adds a typed `read_<field>` column for each field that needs parsing."""
    return f"""(
        SELECT *,
               {_parse_number("price")} AS read_price,
               {_parse_number("quantity")} AS read_quantity,
               epoch_ms(CASE WHEN {IS_VALID_EPOCH_MILLIS} THEN timestamp END)::TIMESTAMPTZ AS read_timestamp,
               {_parse_timestamp("collected_at", _RECEIPT_TIME_PATTERN)} AS read_collected_at
        FROM {raw_trades})"""


def deduplicate_trades(raw_trades: str, keys: str = "trade_id") -> str:
    """Build a subquery that keeps the first trade per key, in arrival order."""
    return f"(SELECT * FROM {raw_trades} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY arrival_seq) = 1)"


def filter_valid_trades(raw_trades: str) -> str:
    """Build a subquery of parsed trades with no nulls and a positive price and quantity, including `arrival_seq`."""
    return f"""(
        SELECT arrival_seq, symbol, trade_id, read_price AS price, read_quantity AS quantity, is_buyer_maker,
               read_timestamp AS timestamp, read_collected_at AS collected_at
        FROM {add_parsed_fields(raw_trades)}
        WHERE COLUMNS(*) IS NOT NULL AND read_price > 0 AND read_quantity > 0)"""


def cleaned(raw_trades: str) -> str:
    """Build a subquery that deduplicates raw trades, then drops invalid ones."""
    return filter_valid_trades(deduplicate_trades(raw_trades))


def candles(trades: str) -> str:
    """Build a subquery that aggregates clean trades into one-minute candles."""
    return f"(SELECT symbol, {MINUTE} AS minute, {OHLCV} FROM {trades} GROUP BY ALL)"


MESSAGES = _parse_json_records("feed_messages", "value", list("stpqmT"), _RAW_TYPES)
IS_TRADE_MESSAGE = (
    "coalesce(kind = 'OBJECT' AND bad_key IS NULL AND symbol <> '', false)"
)
FEED_TRADES = f"""(
    SELECT message_seq AS arrival_seq, symbol, trade_id, price, quantity, is_buyer_maker, timestamp,
           strftime(received_at, '%Y-%m-%dT%H:%M:%SZ') AS collected_at
    FROM {MESSAGES} WHERE {IS_TRADE_MESSAGE})"""

LOG_LINES = rf"""(
    SELECT *, CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                   WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN bad_key IS NOT NULL THEN 'wrong_type'
                   ELSE 'ok' END AS status
    FROM {_parse_json_records("raw_log_lines", "line", _FIELD_NAMES, _RAW_TYPES)})"""

EXPORTED_TRADES = f"""(
    SELECT * FROM (
        SELECT symbol, trade_id, price, quantity, is_buyer_maker,
               {_parse_timestamp("timestamp", _EXPORT_TIME_PATTERN)} AS timestamp,
               {_parse_timestamp("collected_at", _EXPORT_TIME_PATTERN)} AS collected_at
        FROM {_parse_json_records("clean_log_lines", "line", _FIELD_NAMES, _EXPORT_TYPES)}
        WHERE bad_key IS NULL)
    WHERE COLUMNS(*) IS NOT NULL)"""

CLEAN_TRADES = cleaned("raw_trades")
CANDLES = candles("stored_trades")
RETURNS = f"""(
    SELECT later.symbol, later.minute, ln(later.close / earlier.close) AS log_return
    FROM {CANDLES} later
    JOIN {CANDLES} earlier ON later.symbol = earlier.symbol AND later.minute = earlier.minute + INTERVAL 1 MINUTE)"""
