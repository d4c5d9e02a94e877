"""Test that window operations scale by task count rather than task size, without changing results."""

from uuid import uuid4

import pytest

from backglance import STANDARD, FeaturePlan, WideTable, point_features
from backglance.operators.skew import TASK_PAIRS, TASK_ROWS
from backglance.reports.windows import coverage
from backglance.sources.storage import create_small_dataframe
from tests.brute_force import FACT_SCHEMA, POINT_SCHEMA, generate_edge_case_data
from tests.support import assert_same_rows, collect_rows

POINTS, FACTS = generate_edge_case_data()
POINT_FACT_PAIR_COUNT = sum(
    entity == fact.entity for entity, _ in POINTS for fact in FACTS
)


@pytest.fixture
def points(spark):
    return create_small_dataframe(spark, POINTS, POINT_SCHEMA)


@pytest.fixture
def facts(spark):
    return create_small_dataframe(spark, FACTS, FACT_SCHEMA)


@pytest.fixture
def assert_divided(spark, configure):
    """Return a helper asserting that a lower limit yields the same rows with at least 30 more tasks in the largest stage."""
    context = spark.sparkContext

    def run_and_count_tasks(build_df):
        job_group_id = uuid4().hex
        tracker = context.statusTracker()
        context.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            rows = collect_rows(build_df())
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        stage_ids = (
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group_id)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        )
        return rows, max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )

    def check(build_df, config_key, limit):
        expected, baseline_task_count = run_and_count_tasks(build_df)
        configure(config_key, limit)
        rows, task_count = run_and_count_tasks(build_df)
        assert task_count >= baseline_task_count + 30
        assert_same_rows(rows, expected)

    return check


def test_coverage_task_count_scales_with_pairs_and_windows(
    points, facts, assert_divided
):
    assert_divided(
        lambda: coverage(points, facts, [1, 2, 4]),
        TASK_PAIRS,
        POINT_FACT_PAIR_COUNT // 20,
    )


def test_wide_matrix_task_count_scales_with_pairs_and_windows(
    points, facts, assert_divided
):
    plan = FeaturePlan.grid(
        "amount:double,state:string", [*STANDARD, "num_flips"], [1, 2, 6, 18]
    )
    assert_divided(
        lambda: point_features(points, facts, plan),
        TASK_PAIRS,
        POINT_FACT_PAIR_COUNT // 15,
    )


@pytest.mark.usefixtures("all_heavy")
def test_task_count_scales_with_rows_for_skewed_facts_with_known_at(
    points, facts, assert_divided
):
    plan = FeaturePlan.grid("amount:double,state:string", "count,mean,last", [1, 3])
    known_facts_df = facts.withColumnRenamed("landed_at", "known_at")
    assert_divided(
        lambda: point_features(points, known_facts_df, plan), TASK_ROWS, len(FACTS) // 3
    )


def test_task_count_scales_with_rows_for_snapshots_unioned_with_fact_log(
    points, facts, assert_divided
):
    snapshots = WideTable(
        facts.selectExpr("entity", "fact_time", "value_num as debt"),
        "entity",
        "fact_time",
    )
    combined_df = snapshots.facts().unionByName(facts.drop("landed_at"))
    plan = FeaturePlan.grid("debt:double,amount:double", "mean,last", [6])
    assert_divided(
        lambda: point_features(points, combined_df, plan), TASK_ROWS, len(FACTS) // 40
    )
