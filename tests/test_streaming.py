"""Tests for streaming jobs with late data, far-future timestamps and failures partway through a micro-batch."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from backglance import FeaturePlan, PlanError
from backglance.models.linear import LinearModel
from backglance.sources.batches import BatchTable
from backglance.sources.storage import create_small_dataframe
from backglance.sources.warehouse import SCHEMAS
from backglance.streaming.facts import (
    FactIngest,
    ValueChangeCounts,
    LatestState,
    MonthlyClose,
)
from backglance.streaming.features import (
    FactLabelStreamJoin,
    FactsToFeatures,
    LabelsToFeatures,
)
from backglance.streaming.scoring import OutcomeScoring
from tests.support import (
    assert_same_rows,
    create_facts_df,
    create_labels_df,
    collect_rows,
)

FAR_FUTURE_TIME = "2099-01-01 00:00:00"


def day(day_number: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=day_number - 1)


def make_fact(value, event_time, arrival_day, entity="e", attribute="a"):
    return (
        entity,
        attribute,
        value,
        event_time if isinstance(event_time, str) else str(day(event_time)),
        day(arrival_day),
    )


def make_label(label_time, arrival_day, entity="e"):
    return (
        entity,
        label_time if isinstance(label_time, str) else str(day(label_time)),
        None,
        None,
        day(arrival_day),
    )


class FileStreamSource:
    def __init__(self, spark, base_dir, table_name):
        self.spark = spark
        self.folder = base_dir / table_name
        self.schema = SCHEMAS[table_name]
        self.folder.mkdir()

    def deliver(self, *rows):
        """Write the rows to a new Parquet file and return a streaming DataFrame over the source directory."""
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            create_small_dataframe(self.spark, rows, self.schema).toArrow(),
            self.folder / file_name,
        )
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))


@pytest.fixture
def facts(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "fact_log")


@pytest.fixture
def labels(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "label_rows")


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


def crash_and_restart(job, *streams):
    """Inject a failure right after the micro-batch's first write, then restart the job."""
    original_append = BatchTable.append

    def append_then_fail(table, df, batch_id):
        original_append(table, df, batch_id)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BatchTable, "append", append_then_fail)
        job.catch_up(*streams)
    job.catch_up(*streams)


def test_each_fact_is_stored_exactly_once(spark, facts, folder):
    job = FactIngest(spark, folder)
    job.catch_up(
        facts.deliver(
            make_fact("1", 1, 2),
            make_fact("1", 1, 2),
            make_fact(None, 1, 2),
            make_fact("3", FAR_FUTURE_TIME, 2),
        )
    )
    crash_and_restart(
        job,
        facts.deliver(
            make_fact("1", 1, 900),
            make_fact("", 1, 900),
            make_fact("2", 1, 900),
            make_fact("1", "soon", 900),
        ),
    )
    assert_same_rows(
        collect_rows(job.read().select("value")), [("1",), (None,), ("2",), ("3",)]
    )
    assert collect_rows(job.quarantine.read().select("rawtime", "reason")) == [
        ("soon", "bad_time")
    ]


def test_older_fact_does_not_override_tombstone(spark, facts, folder):
    job = LatestState(spark, folder)
    job.catch_up(
        facts.deliver(
            make_fact("NA", 5, 6, "gone"),
            make_fact("NA", 5, 6, "back"),
            make_fact("a", 5, 6, "kept"),
        )
    )
    crash_and_restart(
        job,
        facts.deliver(
            make_fact("z", 4, 9, "gone"),
            make_fact("b", 7, 9, "back"),
            make_fact("z", FAR_FUTURE_TIME, 9, "kept"),
        ),
    )
    assert_same_rows(
        collect_rows(job.read()),
        [("back", "a", "b", day(7)), ("kept", "a", "a", day(5))],
    )


def test_month_closes_at_start_of_eighth_day_of_next_month(spark, facts, folder):
    job = MonthlyClose(spark, folder, ["a"])
    job.catch_up(
        facts.deliver(
            make_fact("1", 31, 32),
            make_fact("5", FAR_FUTURE_TIME, 32),
            make_fact("word", 31, 32),
        )
    )
    crash_and_restart(
        job, facts.deliver(make_fact("2", 1, 38.999), make_fact("100", 31, 39))
    )
    expected = [
        ("e", "a", "2024-01", 2, 1, 3.0, 1.0, 2.0),
        ("e", "a", "2099-01", 1, 0, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(collect_rows(job.read()), expected)
    assert collect_rows(job.late_facts.read().select("value")) == [("100",)]
    assert spark.read.parquet(f"{folder}/months/batch=1").count() == 1 and not list(
        Path(folder).rglob("state")
    )


def test_late_value_between_equal_values_adds_two_changes(spark, facts, folder):
    job = ValueChangeCounts(spark, folder, ["a"])
    job.catch_up(
        facts.deliver(
            make_fact("x", 1, 9),
            make_fact("x", 1.5, 9),
            make_fact("x", 5, 9),
            make_fact("x", 5, 9, "untouched"),
        )
    )
    crash_and_restart(
        job,
        facts.deliver(
            make_fact("y", 1.25, 90),
            make_fact("y", 3, 90),
            make_fact("x", 5, 90),
            make_fact(None, 6, 90),
        ),
    )
    assert_same_rows(
        collect_rows(job.read()), [("e", "a", 6, 4, "x"), ("untouched", "a", 1, 0, "x")]
    )
    job.catch_up(facts.deliver(make_fact("z", 70, 91), make_fact("x", -40, 91)))
    assert collect_rows(job.read().filter("entity = 'e'")) == [("e", "a", 8, 5, "z")]


def test_new_facts_update_only_affected_points(spark, facts, folder):
    points_df = create_labels_df(
        spark, [("e", str(day(10))), ("e", str(day(3))), ("unreached", str(day(10)))]
    )
    job = FactsToFeatures(
        spark, folder, points_df, FeaturePlan.grid("a:int", "count,stddev,last", [1])
    )
    job.catch_up(facts.deliver(make_fact("1", 2, 9), make_fact("3", 8, 9)))
    crash_and_restart(job, facts.deliver(make_fact("5", 4, 400)))
    expected = [
        ("e", day(10), 3, 2.0, 3.0),
        ("e", day(3), 1, None, 1.0),
        ("unreached", day(10), 0, None, None),
    ]
    assert_same_rows(collect_rows(job.read()), expected)
    assert spark.read.parquet(f"{folder}/matrix/batch=1").count() == 1


def test_aggregates_requiring_history_are_rejected(spark, folder):
    with pytest.raises(PlanError, match="flips"):
        FactsToFeatures(
            spark,
            folder,
            create_labels_df(spark, []),
            FeaturePlan.grid("a:int", "num_flips", [1]),
        )


def test_each_label_row_is_processed_exactly_once(spark, labels, folder):
    history_df = create_facts_df(spark, [make_fact("4", 1, 2)[:4]])
    job = LabelsToFeatures(
        spark, folder, history_df, FeaturePlan.grid("a:int", "sum", [1])
    )
    job.catch_up(labels.deliver(make_label("soon", 5)))
    crash_and_restart(
        job,
        labels.deliver(
            make_label(2, 6), make_label(2, 6), make_label(2, 6, entity=None)
        ),
    )
    assert_same_rows(
        collect_rows(job.read().select("rawtime", "a_sum_1")),
        [("soon", None)] + [(str(day(2)), 4.0)] * 2,
    )


def test_points_wait_for_late_facts_until_grace_period_ends(
    spark, facts, labels, folder
):
    job = FactLabelStreamJoin(
        spark, folder, FeaturePlan.grid("a:int", "sum", [1]), grace=timedelta(days=7)
    )
    job.catch_up(
        facts.deliver(make_fact("1", 9, 17), make_fact("9", FAR_FUTURE_TIME, 17)),
        labels.deliver(make_label(10, 11), make_label(15, 16)),
    )
    assert collect_rows(job.read()) == []
    late_facts_df = facts.deliver(make_fact("10", 9, 17), make_fact("100", 9, 17.5))
    crash_and_restart(
        job, late_facts_df, labels.deliver(make_label(10, 18), make_label(2, 18))
    )
    finalized_rows = [("e", day(10), 11.0), ("e", day(2), None)]
    assert_same_rows(collect_rows(job.read()), finalized_rows)
    assert collect_rows(job.waiting.last()) == [("e", day(15))]
    for _ in range(2):
        job.close()
    assert_same_rows(collect_rows(job.read()), [*finalized_rows, ("e", day(15), 111.0)])


def test_duplicate_points_are_scored_once(spark, labels, folder):
    model = LinearModel(
        FeaturePlan.grid("a:int", "mean", [1]),
        "logit",
        0.0,
        {"a_mean_1": 1.0},
        n_train=2,
    )
    job = OutcomeScoring(
        spark,
        folder,
        create_facts_df(spark, [make_fact("3", 1, 2)[:4]]),
        model,
        since=day(5),
    )
    job.catch_up(labels.deliver(make_label(5, 6), make_label(4, 6)))
    crash_and_restart(
        job,
        labels.deliver(
            make_label(5, 7), make_label(5, 7, "new"), make_label(5, 7, "new")
        ),
    )
    assert_same_rows(
        collect_rows(job.read()), [("e", day(5), 0.8), ("new", day(5), None)]
    )
    assert not list(Path(folder).rglob("state"))
