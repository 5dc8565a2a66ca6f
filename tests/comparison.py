"""Helpers for comparing results, inspecting query plans and running the SQL definitions in DuckDB."""

import contextlib
import io
import math
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skymart.sources.schemas import TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables that exist in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as a list of tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and order match, and that rows match in any order within a float tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    tolerance = 1e-6 if pa.float32() in actual.schema.types else 1e-9
    actual_groups = _group_floats_by_key(actual)
    expected_groups = _group_floats_by_key(expected)
    for key, rows in expected_groups.items():
        assert len(actual_groups[key]) == len(rows), f"rows with {key}"
        for row, expected_row in zip(
            sorted(actual_groups[key], key=_round_floats),
            sorted(rows, key=_round_floats),
        ):
            is_close = all(
                math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
                for a, b in zip(row, expected_row)
            )
            assert is_close, f"{key}: {row} is not {expected_row}"


def _group_floats_by_key(table: pa.Table) -> dict[tuple, list[list[float]]]:
    groups = defaultdict(list)
    for row in zip(*[column.to_pylist() for column in table.columns]):
        key = tuple(float if isinstance(value, float) else value for value in row)
        groups[key].append([value for value in row if isinstance(value, float)])
    return groups


def _round_floats(row: list[float]) -> list[float]:
    return [float(f"{value:.6g}") for value in row]
