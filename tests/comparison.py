"""Helpers to compare Spark results with reference results from DuckDB or pure Python."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeline.plans import Query
from tapeline.sources.archive import TABLES, get_table_path


def get_cross_check_sql(query: Query) -> str | None:
    """Return the query's DuckDB statement from its sibling `_sql` module, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_duckdb(archive: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables of an archive."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            if Path(get_table_path(archive, name)).exists():
                connection.read_parquet(get_table_path(archive, name)).create_view(name)
        return pa.table(connection.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: pa.Table, abs_tolerance: float = 1e-12
) -> None:
    """Assert equal column names, types and rows, ignoring row order. A float tolerance allows for summation order."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in expected.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name}"
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=abs_tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (left, right) in enumerate(zip(actual_col, expected_col))
                if left != right
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_same_rows(
    actual: DataFrame, expected: list[tuple], abs_tolerance: float = 1e-12
) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    table = actual.toArrow()
    rows = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_same_table(table, pa.Table.from_pylist(rows, table.schema), abs_tolerance)
