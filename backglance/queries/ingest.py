"""Ingestion and data quality queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.times import epoch_seconds, time_range_conditions
from backglance.jobs.fact_store import FactStore
from backglance.jobs.ingest import convert_archive, load_fact_lines, load_label_lines
from backglance.operators.levels import history_intervals
from backglance.reports.attributes import frequent_values, profile_attributes
from backglance.reports.inputs import (
    audit_fact_files,
    audit_labels,
    check_conformance,
    scan_types,
)
from backglance.sources.inputs import parse_labels
from backglance.sources.storage import new_run_dir, write_table
from backglance.sources.warehouse import Warehouse
from backglance.sources.wide import WideTable


def preprocess_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every fact log row with its value parsed as a number and its time as epoch seconds."""
    facts = Warehouse(spark, sf_dir).facts()
    return facts.select(
        "entity",
        "attribute",
        "value",
        "value_num",
        epoch_seconds("fact_time").alias("epoch_seconds"),
    )


def fact_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load pipe-delimited files into a typed fact table, quarantining invalid lines."""
    lines = Warehouse(spark, sf_dir).table("fact_lines").filter(F.col("feed") == "pipe")
    return load_fact_lines(lines, new_run_dir(spark, "fact-files"))


def fact_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines in each raw fact file by validation status."""
    return audit_fact_files(Warehouse(spark, sf_dir).table("fact_lines"))


def label_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load pipe- and colon-delimited label files and return each line's validation status."""
    return load_label_lines(
        Warehouse(spark, sf_dir).table("label_lines"), new_run_dir(spark, "label-files")
    )


def archive_fact_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the comma-separated archive to the feature job's input format."""
    return convert_archive(
        Warehouse(spark, sf_dir).table("fact_lines"), new_run_dir(spark, "archive")
    )


def fact_store_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert facts into a fact store in three batches by arrival time: before, during and after 2024."""
    fact_log = Warehouse(spark, sf_dir).table("fact_log")
    store = FactStore(spark, new_run_dir(spark, "fact-store"))
    for batch_id, in_batch in enumerate(
        time_range_conditions("landed_at", [datetime(2024, 1, 1), datetime(2025, 1, 1)])
    ):
        store.merge(fact_log.filter(in_batch), batch_id)
    return store.read()


def attribute_history_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each value's validity intervals per entity and attribute (SCD Type 2); deletions leave gaps."""
    return write_table(
        history_intervals(Warehouse(spark, sf_dir).facts(), "NA"),
        new_run_dir(spark, "history"),
    )


def attribute_type_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer from the fact log whether each attribute is continuous or categorical."""
    return scan_types(Warehouse(spark, sf_dir).facts())


def dictionary_conformance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find undeclared attributes, unused dictionary entries, and values that violate their declared encoding."""
    warehouse = Warehouse(spark, sf_dir)
    return check_conformance(warehouse.facts(), warehouse.dictionary())


def label_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count labels that are invalid, duplicated, conflicting or without fact history, by arrival month."""
    warehouse = Warehouse(spark, sf_dir)
    return audit_labels(parse_labels(warehouse.table("label_rows")), warehouse.facts())


def snapshot_melt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the wide account snapshots into facts, inferring each feature's kind from its column type."""
    return WideTable(
        Warehouse(spark, sf_dir).table("account_snapshots"), "entity", "taken_at"
    ).melt()


def approx_attribute_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each attribute's entity coverage, cardinality and quantiles."""
    return profile_attributes(Warehouse(spark, sf_dir).facts())


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each attribute's frequent values (1% threshold) to identify categories and undeclared tombstones."""
    return frequent_values(Warehouse(spark, sf_dir).facts(), share=0.01)
