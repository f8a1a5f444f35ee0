"""Compare DataFrames with expected rows, ignoring row order and small floating-point errors."""

import math
from pathlib import Path

import duckdb

from lodgemart.sources import SCHEMAS
from lodgemart.statements import load_statement, with_shared_definitions

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(source: str):
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(source) / f"{table_name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table_name)
    return connection


def query(source: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the source tables and shared SQL definitions and return its rows."""
    with connect(source) as connection:
        return connection.sql(with_shared_definitions(sql)).fetchall()


def evaluate(spark, expression, values, data_type="string") -> list:
    """Evaluate an expression over a ``value`` column and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def assert_matches_statement(actual_df, job, source: str):
    """Assert that the column names, types and rows match those of the job's reference SQL."""
    with connect(source) as connection:
        expected = connection.sql(load_statement(job))
        expected_types = [
            _SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(actual_df, expected.fetchall())


def assert_rows(actual_df, expected_rows):
    """Assert that the DataFrame has exactly the expected rows, duplicates included, in any order."""
    actual_rows = sorted((tuple(row) for row in actual_df.collect()), key=_sort_key)
    expected_rows = sorted((tuple(row) for row in expected_rows), key=_sort_key)
    for actual, expected in zip(actual_rows, expected_rows):
        assert len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        ), f"{actual} != {expected}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-7)
    return ours == theirs
