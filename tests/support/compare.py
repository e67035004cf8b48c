"""Helpers to run SQL on a data directory and compare tables, ignoring row order and floating-point rounding."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from logitloom.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in (*SCHEMAS, "lineitem", "part"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, including duplicates, with doubles compared to nine significant digits."""
    assert [(field.name, _kind(field.type)) for field in actual.schema] == [
        (field.name, _kind(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _kind(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float values first, so that rounding differences cannot misalign them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            _normalize_value(value) for value in row if not isinstance(value, float)
        ]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _normalize_value(value: object) -> object:
    return value.timestamp() if isinstance(value, datetime) else value


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
