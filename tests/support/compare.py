"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.sqltext import load_statement


def run_sql(sql: str, folder: str) -> pa.Table:
    """Register the Parquet tables in a folder as DuckDB views and run a query against them."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_named_statement(name: str, folder: str) -> pa.Table:
    """Load one of the library's SQL statements by name and run it in DuckDB."""
    return run_sql(load_statement(name), folder)


def as_dicts(table) -> list[dict]:
    """Return the rows of a DataFrame or Arrow table as dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def as_tuples(table) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a canonical order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(map(tuple, table), key=_order)


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a relative tolerance."""
    actual = as_tuples(actual)
    expected = as_tuples(expected)
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted, [tolerance] * len(found))
        ), (found, wanted)
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column order and rows match."""
    assert actual.columns == expected.column_names
    assert_rows(actual, expected)


def _order(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted, tolerance: float) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=tolerance, abs_tol=tolerance * 1e-4)
    return type(found) is type(wanted) and found == wanted
