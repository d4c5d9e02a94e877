"""Test that a merge shuffles the incoming batch once and little of the target table. All facts are synthetic."""

import re

import pytest

from backglance.jobs.fact_store import FactStore
from backglance.operators.skew import BROADCAST_ROWS, TASK_ROWS
from backglance.sources import batches
from backglance.sources.warehouse import SCHEMAS
from backglance.streaming.facts import FactIngest
from tests.support import assert_same_rows, get_query_plan, collect_rows


def create_fact_batch(spark, ids, value_expr, arrival_day):
    return spark.range(ids.start, ids.stop).selectExpr(
        "string(id) as entity",
        "'a' as attribute",
        f"string({value_expr}) as value",
        "concat('2024-0', id % 3 + 1, '-01 00:00:00') as rawtime",
        f"timestamp_ntz'2024-04-0{arrival_day}' as landed_at",
    )


@pytest.fixture(params=[0, 1000], ids=["whole_months", "sieved"])
def written_plans(request, configure, monkeypatch):
    """Capture the physical plan of every batch written to a partitioned table."""
    configure(BROADCAST_ROWS, request.param)
    configure(TASK_ROWS, 200)
    plans, original_write = [], batches.write_files

    def record_plan_and_write(df, path, partition_by):
        if partition_by:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(df, path, partition_by)

    monkeypatch.setattr(batches, "write_files", record_plan_and_write)
    return plans


def find_fact_shuffles(plan):
    """Count shuffles, excluding those keyed by a grouping expression, which move only the pre-filter's bitmap words."""
    return sum(
        "_groupingexpression" not in keys
        for keys in re.findall(r"\bExchange (.*)", plan)
    )


def test_streamed_facts_are_shuffled_once(spark, tmp_path, written_plans):
    job = FactIngest(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"
    for arrival_day, ids in enumerate([range(900), range(880, 910)], start=1):
        batch_df = create_fact_batch(spark, ids, "nullif(id % 2, 0)", arrival_day)
        batch_df.union(batch_df).write.mode("append").parquet(input_dir)
        job.catch_up(spark.readStream.schema(SCHEMAS["fact_log"]).parquet(input_dir))
    expected = [
        (str(entity_id), "1" if entity_id % 2 else None) for entity_id in range(910)
    ]
    assert_same_rows(collect_rows(job.read().select("entity", "value")), expected)
    assert list(map(find_fact_shuffles, written_plans)) == [1, 1]


def test_merge_shuffles_once_and_uncorrected_facts_are_read_without_shuffle(
    spark, tmp_path, written_plans
):
    store = FactStore(spark, str(tmp_path))
    loads = {"z": range(900), "b": range(880, 910), "NA": range(870, 890)}
    for load_id, (value, ids) in enumerate(loads.items()):
        store.merge(create_fact_batch(spark, ids, repr(value), load_id + 1), load_id)
    latest_values = {
        str(entity_id): value for value, ids in loads.items() for entity_id in ids
    }
    assert_same_rows(
        collect_rows(store.read().select("entity", "value")),
        [row for row in latest_values.items() if row[1] != "NA"],
    )
    assert list(map(find_fact_shuffles, written_plans)) == [1, 1, 1]
    assert ("BroadcastHashJoin LeftAnti" in get_query_plan(store.read())) == (
        spark.conf.get(BROADCAST_ROWS) != "0"
    )
