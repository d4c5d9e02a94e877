"""Tests for gradients when an entity's row count times its time span in microseconds overflows 64 bits."""

import pytest

from backglance.queries import jobs, windows
from backglance.sources.storage import create_small_dataframe
from backglance.sources.warehouse import SCHEMAS

SLOPE = 3.0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write tables for a synthetic account with 720 readings per day for 700 days, rising by ``SLOPE`` per day."""
    data_dir = tmp_path_factory.mktemp("busy")
    landed_at_expr = "timestamp_ntz'2025-01-01' as landed_at"
    entries = [
        "p:funds|type=continuous",
        "p:trend|source=p:funds|window=24 months|expression=gradient",
    ]
    tables = {
        "fact_log": spark.range(700 * 720).selectExpr(
            "'house' as entity",
            "'funds' as attribute",
            f"string(id % 700 * {SLOPE}) as value",
            "string(timestamp_ntz'2022-01-01' + make_dt_interval(int(id % 700))) as rawtime",
            landed_at_expr,
        ),
        "label_rows": spark.range(1).selectExpr(
            "'house' as entity",
            "'2023-12-01 12:00:00' as rawtime",
            "'0' as outcome",
            "'0' as loss",
            landed_at_expr,
        ),
        "dictionary_lines": create_small_dataframe(
            spark, enumerate(entries), SCHEMAS["dictionary_lines"]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_window_gradient_does_not_overflow(spark, folder):
    (row,) = windows.window_gradient(spark, folder).collect()
    assert row[2:] == pytest.approx([SLOPE] * 6)


def test_dictionary_gradient_does_not_overflow(spark, folder):
    (row,) = jobs.feature_job_dictionary(spark, folder).collect()
    assert (row.feature, row.result) == ("p:trend", pytest.approx(SLOPE))


def test_dictionary_file_gradient_does_not_overflow(spark, folder):
    (row,) = jobs.feature_job_dictionary_file(spark, folder).collect()
    assert (row.feature, row.result) == ("p:trend", pytest.approx(SLOPE))
