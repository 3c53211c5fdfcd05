"""Compare every named query that has a SQL equivalent against DuckDB, on both sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapeline.plans import catalog
from tapeline.sources.archive import TABLES, get_table_path
from tests.builders import (
    make_edge_case_messages,
    make_edge_case_records,
    make_edge_case_trades,
    to_arrow,
)
from tests.comparison import assert_same_table, get_cross_check_sql, run_duckdb

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"
QUERIES = catalog()
STATEMENTS = {
    name: sql for name, query in QUERIES.items() if (sql := get_cross_check_sql(query))
}
# Edge cases for text files are tested separately.
CROSS_CHECKS = [("sample", name) for name in STATEMENTS] + [
    ("awkward", name) for name, sql in STATEMENTS.items() if "_log_lines" not in sql
]


@pytest.fixture(scope="module")
def archives(archive, tmp_path_factory) -> dict[str, str]:
    def write_archive(tables: dict[str, list]) -> str:
        folder = str(tmp_path_factory.mktemp("archive"))
        for name, rows in tables.items():
            pq.write_table(to_arrow(rows, TABLES[name]), get_table_path(folder, name))
        return folder

    edge_case_tables = {
        "stored_trades": make_edge_case_trades(),
        "raw_trades": make_edge_case_records(),
        "feed_messages": make_edge_case_messages(),
        "subscriptions": [("btcusdt", "BTCUSDT"), ("silent", "BTCUSDT"), ("", "OTHER")],
    }
    return {
        "sample": archive,
        "awkward": write_archive(edge_case_tables),
        "empty": write_archive({name: [] for name in TABLES}),
    }


@pytest.fixture(scope="module")
def results(request, spark, archives):
    """Yield futures for the selected test cases. Small queries are latency-bound, so several run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(data: str, name: str):
        return QUERIES[name](spark, archives[data]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["data"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CROSS_CHECKS)
def test_query_matches_duckdb(results, archives, data, name):
    expected = run_duckdb(archives[data], STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_table(results[data, name].result(), expected)


@pytest.mark.parametrize(("data", "name"), [("empty", name) for name in QUERIES])
def test_query_returns_documented_columns_for_empty_input(results, data, name):
    summary_row_counts = {
        "cleaning_audit": 1,
        "storage_footprint": 1,
        "verify_store_roundtrip": 2,
        "profile_raw_log": 7,
    }
    result = results[data, name].result()
    assert result.num_rows == summary_row_counts.get(name, 0)
    (docs_entry,) = [
        line
        for line in QUERY_DOCS_PATH.read_text().splitlines()
        if line.startswith(f"| `{name}` |")
    ]
    assert docs_entry.endswith(f"| {', '.join(result.column_names)} |")
