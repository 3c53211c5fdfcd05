"""DuckDB reference queries for `ingestion`."""

from tapeline.plans import common_sql as common

COLLECT_TRADE_FEEDS = f"SELECT {common.FIELDS} FROM {common.FEED_TRADES}"

NORMALIZE_TRADES = f"SELECT * FROM {common.FEED_TRADES}"

REJECTED_FEED_MESSAGES = f"""
SELECT message_seq, feed,
       CASE WHEN kind IS NULL THEN 'not_json'
            WHEN kind <> 'OBJECT' THEN 'not_object'
            WHEN bad_key IS NOT NULL THEN 'wrong_type'
            ELSE 'no_symbol' END AS reason,
       bad_key, value
FROM {common.MESSAGES}
WHERE NOT {common.IS_TRADE_MESSAGE}
"""

FEEDS_TO_REPORTS_END_TO_END = (
    f"SELECT * FROM {common.candles(common.cleaned(common.FEED_TRADES))}"
)

READ_RAW_LOG_FILES = f"""
WITH numbered AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_seq) AS line_no, status, line_seq
    FROM {common.LOG_LINES}
), good AS (
    SELECT line_seq, {common.FIELDS} FROM {common.LOG_LINES} WHERE status = 'ok'
)
SELECT * EXCLUDE (line_seq) FROM numbered LEFT JOIN good USING (line_seq) WHERE status <> 'blank'
"""

INFER_LOG_SCHEMA = f"""
WITH objects AS (
    SELECT doc FROM {common.LOG_LINES} WHERE kind = 'OBJECT'
), members AS (
    SELECT field_name, json_type(doc, '/' || field_name) AS kind
    FROM (SELECT doc, unnest(json_keys(doc)) AS field_name FROM objects)
), counts AS (
    SELECT field_name,
           CASE WHEN kind LIKE '%BIGINT' THEN 'integer' WHEN kind = 'DOUBLE' THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
           count(*) AS line_count
    FROM members GROUP BY ALL
)
SELECT *, line_count / (SELECT count(*) FROM objects) AS share,
       json_type <> 'null' AND 1 = row_number() OVER (
           PARTITION BY field_name ORDER BY json_type = 'null', line_count DESC, json_type) AS is_main_type
FROM counts
"""

LOAD_NEW_LOG_FILES = f"""
SELECT file_name,
       (ntile(2) OVER (ORDER BY file_name))::INT AS run_no,
       count(*) AS line_count,
       count(*) FILTER (status = 'blank') AS blank_lines,
       count(*) FILTER (status = 'ok') AS loaded_rows,
       count(*) FILTER (status NOT IN ('ok', 'blank')) AS rejected_lines
FROM {common.LOG_LINES}
GROUP BY file_name
"""
