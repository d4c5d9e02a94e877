"""Streaming jobs, run by replaying the stored tables in arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.times import timestamp_literal
from backglance.models.linear import LinearModel
from backglance.models.risk import train_outcome_model
from backglance.plans.features import FeaturePlan
from backglance.queries.models import OUTCOME_INPUTS, OUTCOME_PENALTY, TRAINING_END
from backglance.sources.inputs import with_rawtime
from backglance.sources.storage import new_run_dir
from backglance.sources.warehouse import Warehouse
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
from backglance.streaming.replay import replay
from backglance.streaming.scoring import OutcomeScoring


def stream_fact_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the fact stream into a typed, deduplicated table."""
    return replay(
        FactIngest(spark, new_run_dir(spark, "fact-stream")),
        Warehouse(spark, sf_dir).table("fact_log"),
    )


def stream_facts_to_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the spend features of all known points as facts arrive."""
    tables = Warehouse(spark, sf_dir)
    plan = FeaturePlan.grid("spend:double", "count,sum,stddev,last", [2])
    job = FactsToFeatures(
        spark, new_run_dir(spark, "live-features"), tables.points(), plan
    )
    return with_rawtime(replay(job, tables.table("fact_log")))


def stream_labels_to_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each incoming label with funds and channel features from the stored fact log."""
    tables = Warehouse(spark, sf_dir)
    plan = FeaturePlan.grid("funds:long", "mean,min", [6]) + FeaturePlan.grid(
        "channel:string", "count,last", [6]
    )
    job = LabelsToFeatures(
        spark, new_run_dir(spark, "label-stream"), tables.facts(*plan.attributes), plan
    )
    return replay(job, tables.table("label_rows"))


def stream_facts_and_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the fact and label streams to compute spend features, with a seven-day grace period for late facts."""
    tables = Warehouse(spark, sf_dir)
    plan = FeaturePlan.grid("spend:double", "count,sum,max", [1])
    job = FactLabelStreamJoin(
        spark, new_run_dir(spark, "two-streams"), plan, grace=timedelta(days=7)
    )
    return with_rawtime(
        replay(job, tables.table("fact_log"), tables.table("label_rows"))
    )


def stream_latest_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a serving table with the latest value per entity and attribute."""
    return replay(
        LatestState(spark, new_run_dir(spark, "latest-state")),
        Warehouse(spark, sf_dir).table("fact_log"),
    )


def stream_monthly_close(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly spend and funds aggregates, finalized seven days after each month ends."""
    job = MonthlyClose(
        spark, new_run_dir(spark, "monthly-close"), ["spend", "funds"], grace_days=7
    )
    return replay(job, Warehouse(spark, sf_dir).table("fact_log"))


def stream_flip_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running counts of plan and tier changes, accounting for out-of-order facts."""
    job = ValueChangeCounts(spark, new_run_dir(spark, "flip-counts"), ["plan", "tier"])
    return replay(job, Warehouse(spark, sf_dir).table("fact_log"))


def stream_outcome_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the outcome model on the labels before April 2024, then score later labels as they arrive."""
    tables = Warehouse(spark, sf_dir)
    run_dir = new_run_dir(spark, "live-scores")
    facts = tables.facts(*OUTCOME_INPUTS.attributes)
    model_path = f"{run_dir}/model.json"
    training_labels = tables.outcomes().filter(
        F.col("label_time") < timestamp_literal(TRAINING_END)
    )
    training_result = train_outcome_model(
        training_labels, facts, OUTCOME_INPUTS, OUTCOME_PENALTY, model_path
    )
    model = None if training_result is None else LinearModel.load(spark, model_path)
    return with_rawtime(
        replay(
            OutcomeScoring(spark, run_dir, facts, model, TRAINING_END),
            tables.table("label_rows"),
        )
    )
