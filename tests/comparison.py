"""Helpers for comparing Spark results with DuckDB reference results computed from the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.sources.tables import SCHEMAS


def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with the tables in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create(name)
    return connection


def _normalize_type(data_type: pa.DataType) -> object:
    """Strip engine-specific details from a type: nullability, list element names and time zones."""
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_columns(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_nested(actual.type):
        return np.array(
            [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist())],
            dtype=bool,
        )
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return nulls_match & np.isclose(
            actual.to_numpy(), expected.to_numpy(), 1e-9, 1e-9, equal_nan=True
        )
    return (
        nulls_match
        & pc.equal(actual, expected.cast(actual.type)).fill_null(True).to_numpy()
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas and rows match, ignoring row order. Floats are compared with a tolerance of 1e-9."""
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns differ: {schemas}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(
            ~_compare_columns(actual[name], expected[name])
        )
        sample = [
            table.take(mismatch_indices[:2]).to_pylist() for table in (actual, expected)
        ]
        assert not len(
            mismatch_indices
        ), f"{len(mismatch_indices)} rows differ in {name}: {sample[0]} instead of {sample[1]}"
