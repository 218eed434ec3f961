"""Helpers for comparing Spark results with DuckDB reference results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupcast.queries import get_equivalent_sql
from tests.datasets import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in TABLES:
        conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(table)
    return conn


def get_expected_rows(query: str, data_dir: str) -> pa.Table:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(get_equivalent_sql(query)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    A leading id column that the reference SQL omits must be unique and positive.
    """
    if actual.column_names[1:] == expected.column_names and actual.column_names[
        0
    ].endswith("_id"):
        ids = actual.column(0).to_pylist()
        assert len(set(ids)) == len(ids) and all(value > 0 for value in ids)
        actual = actual.remove_column(0)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sort_rows(rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
