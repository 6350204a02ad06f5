"""Helpers for comparing Spark results with DuckDB query results and expected rows."""

import os
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in `data_dir` and the given Arrow tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(str(data_dir), name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir, allow_empty: bool = False
) -> None:
    """Assert that columns, types and rows match the SQL result, with rtol=1e-9 for floats."""
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert (
        allow_empty or expected.num_rows > 0
    ), "the input gives the comparison nothing to compare"
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        actual_counts = _row_counts(actual.select(exact_cols))
        expected_counts = _row_counts(expected.select(exact_cols))
        extra = list(actual_counts - expected_counts)
        missing = list(expected_counts - actual_counts)
        raise AssertionError(
            f"{exact_cols}: {len(extra)} extra rows {extra[:5]}, {len(missing)} missing {missing[:5]}"
        )
    for name in set(actual.column_names) - set(exact_cols):
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only `columns` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=nulls_first)


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _row_counts(table: pa.Table) -> Counter:
    return Counter(zip(*table.to_pydict().values()))
