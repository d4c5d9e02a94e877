"""Check built-in queries on the stored tables against their reference SQL or documented behavior."""

import numpy as np
import pytest

from backglance.queries import (
    ingest,
    ingest_sql,
    jobs,
    jobs_sql,
    matrices,
    matrices_sql,
    numeric,
    numeric_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    windows,
    windows_sql,
)
from backglance.queries.__main__ import main
from backglance.queries.common_sql import grid, per_label_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    get_data_dir,
    collect_rows,
)

SQL_QUERY_CASES = [
    pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
    for query_module, sql_module in (
        (ingest, ingest_sql),
        (jobs, jobs_sql),
        (windows, windows_sql),
        (numeric, numeric_sql),
        (matrices, matrices_sql),
        (reports, reports_sql),
        (streams, streams_sql),
    )
    for name, sql in vars(sql_module).items()
    if name.isupper() and hasattr(query_module, name.lower())
]


@pytest.mark.parametrize(("query", "sql"), SQL_QUERY_CASES)
def test_query_matches_reference_sql(spark, query, sql):
    assert_matches_sql(
        query(spark, get_data_dir("sf0.001")), sql, get_data_dir("sf0.001")
    )


@pytest.fixture(scope="module")
def dirty_folder(tmp_path_factory):
    """Copy the smallest-scale tables with duplicate rows and extra nulls injected, and return their directory."""
    data_dir = tmp_path_factory.mktemp("dirty")
    conn = connect(get_data_dir("sf0.001"))
    for name in ("fact_log", "label_rows"):
        nullify_exprs = (
            f"if(hash(t, '{c}') % 9 = 0, NULL, {c}) AS {c}"
            for c in conn.table(name).columns[:-1]
        )
        select_sql = f"SELECT {', '.join(nullify_exprs)}, landed_at FROM {name} t"
        conn.execute(
            f"COPY ({select_sql} UNION ALL {select_sql} WHERE hash(t) % 5 = 0) TO '{data_dir}/{name}.parquet'"
        )
    return str(data_dir)


QUERIES_WITH_LARGE_PLANS = """feature_matrix_library_call window_flips window_rank_slope window_fact_pairs label_audit
    feature_coverage_report series_rank_regression window_time_weighted_mean as_known_feature_matrix
    as_known_corrected_features window_decayed_features"""


@pytest.mark.usefixtures("all_heavy")
@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in SQL_QUERY_CASES if case.id in QUERIES_WITH_LARGE_PLANS.split()],
)
def test_skew_plans_match_reference_sql_on_dirty_tables(
    spark, dirty_folder, query, sql
):
    assert_matches_sql(query(spark, dirty_folder), sql, dirty_folder)


def test_queries_can_be_listed_and_run_from_the_command_line(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "window_flips" in capsys.readouterr().out
    main(["fact_file_audit", get_data_dir("sf0.001"), f"{tmp_path}/audit"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/audit"),
        ingest_sql.FACT_FILE_AUDIT,
        get_data_dir("sf0.001"),
    )


def test_numbers_round_trip_through_text_null_replacement(spark):
    data_dir = get_data_dir("sf0.001")
    reference_rows = (
        connect(data_dir)
        .sql(per_label_sql(grid("plan funds", "max last", [1], categorical="plan")))
        .fetchall()
    )
    filled_rows = collect_rows(windows.null_replacement_text(spark, data_dir))
    parsed_rows = [
        (*row[:6], *(None if text == "NA" else float(text) for text in row[6:]))
        for row in filled_rows
    ]
    assert_same_rows(
        parsed_rows,
        [(*row[:5], row[5] or "NA", *row[6:]) for row in reference_rows],
        tolerance=0,
    )


def test_saved_jobs_report_null_counts(spark):
    data_dir = get_data_dir("sf0.001")
    valid_jobs = {
        "card_watch": grid("plan spend", "sum count first", [3, 1], categorical="plan"),
        "liquidity": grid("funds", "stddev skew", [12, 5]),
        "tier_review": grid("growth tier", "max last", [4], categorical="tier"),
        "hand_edited": grid("gauge_02 tier", "mean min", [2, 6]),
        "dormant": grid("arrears", "count sum", [9]),
        "desk_adhoc": grid(
            "logins channel", "count last mean", [3], categorical="channel"
        ),
    }
    saved_jobs = connect(data_dir).sql("SELECT job_name FROM job_configs").fetchall()
    expected = {name: (name, False, None, None, None) for (name,) in saved_jobs}
    for name, columns in valid_jobs.items():
        matrix = connect(data_dir).sql(per_label_sql(columns)).fetchall()
        null_count = sum(row[4:].count(None) for row in matrix)
        expected[name] = (
            name,
            True,
            [column[0] for column in columns],
            len(matrix),
            null_count,
        )
    assert_same_rows(
        collect_rows(jobs.feature_jobs_from_configs(spark, data_dir)), expected.values()
    )
