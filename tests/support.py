"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from backglance import prepare_facts, prepare_labels
from backglance.sources.storage import create_small_dataframe

RAW_FACT_SCHEMA = "entity string, attribute string, value string, rawtime string"
RAW_LABEL_SCHEMA = "entity string, rawtime string"

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "array<string>": "VARCHAR[]",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_facts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return prepare_facts(create_small_dataframe(spark, rows, RAW_FACT_SCHEMA))


def create_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return prepare_labels(create_small_dataframe(spark, rows, RAW_LABEL_SCHEMA))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, using Arrow to leave timezone-naive timestamps unchanged."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-7
) -> None:
    """Assert rows match in any order. Floats may differ by ``tolerance`` (relative or absolute); NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            value_pairs = enumerate(zip(actual_row, expected_row, strict=True))
            mismatches = [
                (column, a, b)
                for column, (a, b) in value_pairs
                if not _is_close(a, b, tolerance)
            ]
            assert (
                not mismatches
            ), f"(column, got, wanted) {mismatches[:5]} in row {actual_row[:5]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert ``df`` has the same column names, types and rows as ``sql`` run in DuckDB over ``data_dir``."""
    expected = connect(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert [DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes] == list(
        map(str, expected.types)
    )
    assert_same_rows(collect_rows(df), expected.fetchall())


def area_under_roc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (
        float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_key = [
        repr(value) if not isinstance(value, float) else "None" for value in row
    ]
    return exact_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
