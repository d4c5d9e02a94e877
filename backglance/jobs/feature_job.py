"""Build a point-in-time feature matrix from facts and labels, and write it as Parquet."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.jobs.declared_features import log_unusable_entries
from backglance.jobs.legacy import build_legacy_matrix
from backglance.operators.matrix import feature_matrix, replace_nulls
from backglance.operators.windows import in_span
from backglance.plans.features import FeaturePlan
from backglance.plans.settings import JobSettings
from backglance.sources.delimited import read_fact_files, read_label_files
from backglance.sources.inputs import TIME_TEXT, prepare_facts, parse_labels
from backglance.sources.lines import (
    check_fact_lines,
    check_label_lines,
    is_ok,
    read_lines,
)
from backglance.sources.storage import cached, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InvalidRowCounts:
    """Counts of input rows missing an entity or a valid timestamp. A row can count toward both."""

    facts_without_entity: int
    facts_without_time: int
    labels_without_entity: int
    labels_without_time: int


@dataclass(frozen=True)
class JobResult:
    matrix: DataFrame
    plan: FeaturePlan
    faults: InvalidRowCounts


def write_matrix(
    labels: DataFrame,
    facts: DataFrame,
    plan: FeaturePlan,
    path: str,
    null_replacement: str | None = None,
) -> DataFrame:
    """Build the feature matrix, overwrite any existing output, and return the written table.

    An interrupted run leaves the existing matrix intact and is safe to retry. Column names follow
    ``FeaturePlan.storable``.
    """
    storable_plan = plan.storable()
    return write_table(
        replace_nulls(
            feature_matrix(labels, facts, storable_plan),
            storable_plan,
            null_replacement,
        ),
        path,
    )


def run_feature_job(spark: SparkSession, settings: JobSettings) -> JobResult:
    """Run the job on headerless pipe-delimited files.

    Text files do not support column pruning, so they are parsed once and the rows needed for the features or the
    invalid row counts are cached.
    """
    plan = settings.plan
    log_unusable_entries(settings.unusable)
    labels = parse_labels(
        read_label_files(
            spark, settings.labels_path, least_fields=settings.label_fields
        )
    )
    typed_facts = prepare_facts(read_fact_files(spark, settings.facts_path))
    is_relevant = F.col("attribute").isin(plan.attributes) & in_span(
        labels, typed_facts, plan.windows
    )
    with cached(
        typed_facts.filter(
            is_relevant | F.isnull("entity") | F.isnull("fact_time")
        ).drop(TIME_TEXT)
    ) as facts:
        invalid_counts = count_invalid_rows(facts, labels)
        log.log(
            logging.WARNING if any(astuple(invalid_counts)) else logging.INFO,
            "unusable input rows: %s",
            invalid_counts,
        )
        labels_with_entity = labels.dropna(subset="entity")
        if settings.legacy:
            matrix = write_table(
                build_legacy_matrix(labels_with_entity, facts, plan.storable()),
                settings.output_path,
            )
        else:
            matrix = write_matrix(
                labels_with_entity,
                facts,
                plan,
                settings.output_path,
                settings.null_replacement,
            )
    return JobResult(matrix, plan, invalid_counts)


def run_on_raw_files(
    spark: SparkSession,
    facts_path: str,
    labels_path: str,
    plan: FeaturePlan,
    output_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Run the job on raw pipe-delimited files, quarantining invalid lines with their rejection reason.

    Header lines may appear anywhere. Label lines may vary in field count; additional fields are output as ``extras``.
    """
    label_lines = check_label_lines(read_lines(spark, labels_path, "pipe"))
    is_label = F.isnotnull("entity") & ~F.col("verdict").isin("blank", "header")
    relevant_lines = (
        check_fact_lines(read_lines(spark, facts_path, "pipe"))
        .filter(F.col("attribute").isin(plan.attributes) | ~is_ok())
        .withColumn("line", F.when(~is_ok(), F.col("line")))
        .drop("feed", "rawtime")
    )
    with cached(relevant_lines) as fact_lines:
        rejected = _to_quarantine_rows("facts", fact_lines.filter(~is_ok())).union(
            _to_quarantine_rows("labels", label_lines.filter(~is_label))
        )
        write_table(rejected, quarantine_path)
        labels = label_lines.filter(is_label).select(
            "entity", "extras", "rawtime", "label_time"
        )
        return write_matrix(labels, fact_lines.filter(is_ok()), plan, output_path)


def count_invalid_rows(facts: DataFrame, labels: DataFrame) -> InvalidRowCounts:
    df = facts.select(
        F.lit(True).alias("is_fact"), "entity", F.col("fact_time").alias("time")
    )
    df = df.union(labels.select(F.lit(False), "entity", "label_time"))
    source_filters = F.col("is_fact"), ~F.col("is_fact")
    counts = (
        F.count_if(source_filter & F.isnull(field))
        for source_filter in source_filters
        for field in ("entity", "time")
    )
    return InvalidRowCounts(*df.agg(*counts).first())


def _to_quarantine_rows(input_name: str, lines: DataFrame) -> DataFrame:
    return lines.select(F.lit(input_name).alias("input"), "file", "line", "verdict")
