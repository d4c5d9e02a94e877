"""Queries that persist or refresh feature matrices, or build them from sources other than the fact log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.aggregates import STANDARD
from backglance.functions.times import time_range_conditions
from backglance.jobs.backfill import Backfill, month_starts
from backglance.jobs.export import export_in_time_order, publish_snapshot
from backglance.jobs.fact_store import FactStore, build_fact_history
from backglance.jobs.feature_job import write_matrix
from backglance.jobs.refresh import StoredMatrix, extend_matrix
from backglance.operators.matrix import feature_matrix, point_features
from backglance.operators.windows import in_span
from backglance.plans.features import Feature, FeaturePlan
from backglance.plans.lookback import Days
from backglance.reports.matrices import profile_columns
from backglance.sources.inputs import TIME_TEXT, prepare_labels, with_rawtime
from backglance.sources.storage import new_run_dir, write_table
from backglance.sources.warehouse import Warehouse
from backglance.sources.wide import WideTable, extract_numeric_facts


def sorted_matrix_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a login feature matrix with row numbers, sorted by label time and entity."""
    tables = Warehouse(spark, sf_dir)
    plan = FeaturePlan.grid("logins:int", "count,max", [1])
    matrix = point_features(tables.points(), tables.facts("logins"), plan)
    return export_in_time_order(matrix, new_run_dir(spark, "sorted-matrix"))


def wide_matrix_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all standard aggregates of 29 numeric attributes over four windows, and profile the 1,044 columns."""
    tables = Warehouse(spark, sf_dir)
    attributes = [
        "spend",
        "funds",
        "tier",
        "growth",
        "logins",
        *(f"gauge_{i:02}" for i in range(1, 25)),
    ]
    plan = FeaturePlan.grid(map(Feature, attributes), STANDARD, [1, 2, 6, 18])
    matrix = with_rawtime(
        point_features(tables.points(), tables.facts(*attributes), plan)
    )
    return profile_columns(
        write_table(matrix, new_run_dir(spark, "wide-matrix")), plan.names
    )


def scoring_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a snapshot of every entity's features as of 2025-01-01, for scoring without a label file."""
    plan = FeaturePlan.grid("spend:double,funds:long", "count,mean,last", [1, 6])
    return publish_snapshot(
        datetime(2025, 1, 1),
        Warehouse(spark, sf_dir).facts(),
        plan,
        new_run_dir(spark, "snapshot"),
    )


def monthly_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill every entity's features at 36 month starts in two runs; the second fills only the missing months."""
    facts = Warehouse(spark, sf_dir).facts()
    months = month_starts(date(2022, 2, 1), date(2025, 1, 1))
    plan = FeaturePlan()
    for window in (12, 1):
        plan += FeaturePlan.grid("spend:double", "count,sum", [window])
        plan += FeaturePlan.grid("funds:long", "max", [window])
    backfill = Backfill(spark, new_run_dir(spark, "backfill"), plan)
    backfill.fill(facts, months[:12])
    backfill.fill(facts, months)
    return backfill.read()


def snapshot_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a feature matrix from the union of the unpivoted account snapshots and the fact log."""
    tables = Warehouse(spark, sf_dir)
    snapshots = WideTable(tables.table("account_snapshots"), "entity", "taken_at")
    aggregates = {
        "debt": "count,mean",
        "overdue_days": "max",
        "frozen": "last",
        "product": "last",
    }
    plan = FeaturePlan()
    for column, aggregate_names in aggregates.items():
        plan += FeaturePlan.grid([snapshots.features[column]], aggregate_names, [6])
    plan += FeaturePlan.grid("spend:double", "sum", [6])
    facts = snapshots.facts(aggregates).unionByName(
        tables.facts("spend").drop("landed_at", TIME_TEXT)
    )
    return with_rawtime(point_features(tables.points(), facts, plan))


def orders_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features for each order from the customer's earlier orders."""
    orders = (
        Warehouse(spark, sf_dir)
        .table("orders")
        .dropna(subset=["o_custkey", "o_orderdate"])
    )
    entity = F.col("o_custkey").alias("entity")
    order_time = F.col("o_orderdate").cast("timestamp_ntz")
    value_columns = F.col("o_totalprice").alias("totalprice"), F.col(
        "o_orderstatus"
    ).alias("orderstatus")
    history = WideTable(
        orders.select(entity, "o_orderdate", *value_columns), "entity", "o_orderdate"
    )
    labels = orders.select(
        "o_orderkey",
        entity,
        order_time.alias("o_orderdate"),
        order_time.alias("label_time"),
    )
    plan = FeaturePlan.grid(history.features.values(), "count,mean,last", [4, 18])
    return feature_matrix(labels, history.facts(), plan).withColumnRenamed(
        "entity", "o_custkey"
    )


def events_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the user's clicks, errors and purchases over the 1-day and 7-day windows before each purchase."""
    events = extract_numeric_facts(
        Warehouse(spark, sf_dir).table("events"), "user_id", "event_type", "value", "ts"
    )
    purchases = events.filter(F.col("attribute") == "purchase").select(
        "entity", F.col("fact_time").alias("label_time")
    )
    plan = FeaturePlan.grid(
        "click:double,error:double,purchase:double", "count,sum", [Days(1), Days(7)]
    )
    return point_features(purchases, events, plan).withColumnsRenamed(
        {"entity": "user_id", "label_time": "ts"}
    )


def matrix_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a matrix of data ingested before July 2024, then refresh only the rows affected by later arrivals."""
    tables = Warehouse(spark, sf_dir)
    plan = FeaturePlan.grid("spend:double", "count,sum,max", [6])
    labels = prepare_labels(tables.table("label_rows"))
    facts = tables.facts("spend")
    in_initial_load, in_incremental_load = time_range_conditions(
        "landed_at", [datetime(2024, 7, 1)]
    )
    stored_matrix = StoredMatrix(spark, new_run_dir(spark, "refreshed-matrix"), plan)
    stored_matrix.build(labels.filter(in_initial_load), facts.filter(in_initial_load))
    stored_matrix.refresh(
        1, labels.filter(in_incremental_load), facts.filter(in_incremental_load), facts
    )
    return with_rawtime(stored_matrix.read())


def matrix_add_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a feature and a window to a stored matrix without recomputing its existing columns."""
    tables = Warehouse(spark, sf_dir)
    run_dir = new_run_dir(spark, "extended-matrix")
    initial_plan = FeaturePlan.grid("funds:long", "min,max", [1])
    matrix = write_matrix(
        tables.labels(), tables.facts("funds"), initial_plan, f"{run_dir}/first"
    )
    extended_plan = FeaturePlan.grid("funds:long,spend:double", "min,max", [1, 12])
    return write_table(
        extend_matrix(matrix, tables.facts(*extended_plan.attributes), extended_plan),
        f"{run_dir}/extended",
    )


def as_known_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute point-in-time features using only facts ingested before each label time, as in production."""
    tables = Warehouse(spark, sf_dir)
    plan = FeaturePlan.grid("spend:double,funds:long", "count,mean,max,last", [1, 3])
    facts = tables.facts(*plan.attributes).withColumnRenamed("landed_at", "known_at")
    return with_rawtime(point_features(tables.points(), facts, plan))


def corrected_fact_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features from the merged fact store, with corrections applied and duplicate and deleted facts removed."""
    tables = Warehouse(spark, sf_dir)
    run_dir = new_run_dir(spark, "corrected-features")
    store = FactStore(spark, run_dir)
    plan = FeaturePlan.grid("spend:double,funds:long", "count,sum,max,last", [1, 6])
    store.merge(tables.table("fact_log"), load=0)
    return write_table(
        with_rawtime(point_features(tables.points(), store.facts(), plan)),
        f"{run_dir}/matrix",
    )


def as_known_corrected_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features from the fact versions valid at each label time, preventing leakage from later corrections."""
    tables = Warehouse(spark, sf_dir)
    plan = FeaturePlan.grid("spend:double,funds:long", "count,sum,max,last", [1, 6])
    points = tables.points()
    facts = tables.facts(*plan.attributes)
    versions = build_fact_history(facts.filter(in_span(points, facts, plan.windows)))
    return with_rawtime(
        point_features(
            points, write_table(versions, new_run_dir(spark, "fact-versions")), plan
        )
    )
