"""Helpers for comparing Spark and DuckDB results, ignoring row order and small floating-point differences."""

import duckdb
import numpy as np
import pyarrow as pa

from fairsky.sources.schemas import TABLE_SCHEMAS


def run_sql(sql, data_dir, **table_overrides):
    """Run DuckDB SQL on the Parquet tables in a directory, optionally overriding some with Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS.keys() - table_overrides.keys():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in table_overrides.items():
            connection.from_arrow(table).create(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        field.name
        for field in actual.schema
        if field.name in ("lat", "lon") or _is_exact_type(field.type)
    ]
    sort_keys = [(name, "ascending") for name in sort_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _is_exact_type(data_type):
    return not (pa.types.is_floating(data_type) or pa.types.is_nested(data_type))


def _assert_same_values(actual, expected, name):
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            actual.value_lengths(), expected.value_lengths(), f"lengths of {name}"
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(actual.type):
        for field, left, right in zip(
            actual.type, actual.flatten(), expected.flatten(), strict=True
        ):
            _assert_same_values(left, right, f"{name}.{field.name}")
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), rtol=1e-8, atol=1e-9, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.cast(actual.type).drop_null(), err_msg=name
        )
