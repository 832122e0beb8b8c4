"""Helpers for inspecting query plans and comparing Spark results with DuckDB SQL over the same tables."""

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        matches = left.is_null().to_numpy() == right.is_null().to_numpy()
        if pa.types.is_floating(field.type):
            matches &= np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-13, atol=1e-9, equal_nan=True
            )
        else:
            matches &= pc.equal(left, right).fill_null(True).to_numpy()
        if not matches.all():
            first_mismatch = int(matches.argmin())
            raise AssertionError(
                f"{actual.slice(first_mismatch, 1).to_pylist()} != {expected.slice(first_mismatch, 1).to_pylist()}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    doubles_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in doubles_last])
