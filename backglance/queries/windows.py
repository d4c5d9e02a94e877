"""Queries for lookback windows and their aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.aggregates import BUILT_IN, Aggregate, Formula, decayed
from backglance.functions.columns import explode_structs, named_struct
from backglance.functions.statistics import Count, Max, Min, Sum
from backglance.functions.times import seconds_between, format_timestamp
from backglance.operators.latest import get_latest_values
from backglance.operators.levels import time_weighted_means
from backglance.operators.long_features import attribute_features, category_counts
from backglance.operators.matrix import feature_matrix, point_features, replace_nulls
from backglance.operators.pairs import window_facts
from backglance.operators.peers import peer_comparison
from backglance.operators.spectrum import window_amplitudes
from backglance.plans.features import FeaturePlan, Kind
from backglance.plans.lookback import Days, Months
from backglance.sources.inputs import label_points, with_rawtime
from backglance.sources.warehouse import Warehouse


def label_window_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the start time and duration of each point's calendar-month windows."""
    starts = (
        named_struct(months=F.lit(m), window_start=Months(m).start("label_time"))
        for m in (1, 2, 4, 6, 18)
    )
    bounds = label_points(Warehouse(spark, sf_dir).labels()).select(
        "*", explode_structs(starts)
    )
    return bounds.select(
        "entity",
        format_timestamp("label_time").alias("rawtime"),
        "months",
        "label_time",
        "window_start",
        seconds_between("window_start", "label_time").alias("span_seconds"),
    )


def window_fact_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the plan facts in each point's two-month window, to trace a feature value to its source records."""
    tables = Warehouse(spark, sf_dir)
    pairs = window_facts(
        tables.points(),
        tables.facts("plan").select("entity", "value", "fact_time"),
        Months(2),
    )
    return with_rawtime(
        pairs.withColumn("age_seconds", seconds_between("fact_time", "label_time"))
    )


def force_categorical_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features with the numeric tier code treated as categorical and funds left continuous."""
    plan = FeaturePlan.grid(
        "tier:int,funds:int", "max,count,first,last", [6], force_categorical="tier"
    )
    return build_point_matrix(Warehouse(spark, sf_dir), plan)


def null_replacement_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a string-valued matrix with null features replaced by ``NA``."""
    plan = FeaturePlan.grid("funds:int,plan:string", "max,last", [1])
    return replace_nulls(build_label_matrix(Warehouse(spark, sf_dir), plan), plan, "NA")


def null_replacement_number(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a dense numeric matrix with null features replaced by -1."""
    plan = FeaturePlan.grid("spend:double,growth:double", "mean,stddev,count", [2])
    return replace_nulls(build_label_matrix(Warehouse(spark, sf_dir), plan), plan, "-1")


def window_flips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the plan and tier value changes in each window."""
    return build_point_matrix(
        Warehouse(spark, sf_dir),
        FeaturePlan.grid("plan:string,tier:string", "num_flips", [1, 2, 8]),
    )


def window_gradient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the slope of funds per day in each window."""
    return build_point_matrix(
        Warehouse(spark, sf_dir),
        FeaturePlan.grid("funds:long", "gradient", [1, 2, 3, 12, 18, 24]),
    )


def window_rank_slope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rank regression slope of funds in each window to measure how tightly the values cluster."""
    return build_point_matrix(
        Warehouse(spark, sf_dir), FeaturePlan.grid("funds:long", "slope", [1, 3])
    )


def day_window_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate spend over day-based lookback windows."""
    windows = [Days(length) for length in (30, 60, 90, 180, 360, 720)]
    return build_point_matrix(
        Warehouse(spark, sf_dir),
        FeaturePlan.grid("spend:double", "sum,min,max,stddev", windows),
    )


def tombstone_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features that exclude each attribute's declared tombstone value, even if it parses as a number."""
    tables = Warehouse(spark, sf_dir)
    dictionary = tables.dictionary()
    categorical_plan = FeaturePlan.grid(
        [dictionary.feature("plan", Kind.CATEGORICAL)], "count,last", [8]
    )
    continuous_plan = FeaturePlan.grid(
        [dictionary.feature("logins", Kind.CONTINUOUS)], "count,min,mean", [8]
    )
    return build_point_matrix(tables, categorical_plan + continuous_plan)


def custom_aggregate_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features with two user-defined aggregates, range and RMS, referenced by name like built-ins."""
    value_range = Formula(
        [Max("value_num"), Min("value_num")],
        lambda max_value, min_value: max_value - min_value,
    )
    rms = Formula(
        [Sum("value_num * value_num"), Count("value_num")],
        lambda sum_squares, n: F.sqrt(sum_squares / n),
    )
    catalog = BUILT_IN.plus(
        Aggregate("range", continuous=value_range), Aggregate("rms", continuous=rms)
    )
    plan = FeaturePlan.grid(
        "spend:double,channel:string", "range,rms,count", [1, 6], catalog=catalog
    )
    return build_point_matrix(Warehouse(spark, sf_dir), plan)


def window_geometric_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the geometric mean of the growth factors in each window."""
    return build_point_matrix(
        Warehouse(spark, sf_dir), FeaturePlan.grid("growth:double", "geomean", [6, 18])
    )


def window_decayed_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exponentially decayed spend counts and sums with half-lives of 7 and 30 days."""
    aggregates = [
        decayed(f"{name}_half{half_life_days}", half_life_days, expr)
        for half_life_days in (7, 30)
        for name, expr in (("count", "if(value is null, 0, 1)"), ("sum", "value_num"))
    ]
    aggregate_names = [aggregate.name for aggregate in aggregates]
    plan = FeaturePlan.grid(
        "spend:double", aggregate_names, [12], catalog=BUILT_IN.plus(*aggregates)
    )
    return build_point_matrix(Warehouse(spark, sf_dir), plan)


def window_spectrum_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute low-frequency, monthly and weekly Fourier amplitudes of spend over the 64 days before each point."""
    tables = Warehouse(spark, sf_dir)
    frequency_bins = {f"spend_amp_{k}": k for k in (0, 1, 2, 9)}
    return with_rawtime(
        window_amplitudes(tables.points(), tables.facts("spend"), 64, frequency_bins)
    )


def long_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute features for every attribute in the fact log in sparse long format, with no explicit attribute list."""
    tables = Warehouse(spark, sf_dir)
    return with_rawtime(
        attribute_features(tables.points(), tables.facts(), months=[1, 6])
    )


def per_fact_rolling_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling aggregates of the entity's spend over the day and the month before each transaction."""
    spend = Warehouse(spark, sf_dir).facts("spend")
    plan = FeaturePlan.grid("spend:double", "count,sum,max", [Days(1), Months(1)])
    return with_rawtime(
        point_features(
            spend.select("entity", F.col("fact_time").alias("label_time")), spend, plan
        )
    )


def latest_state_at_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest plan, town and funds as of each point, with their ages; a tombstone masks older values."""
    tables = Warehouse(spark, sf_dir)
    attributes = ["plan", "town", "funds"]
    return with_rawtime(
        get_latest_values(
            tables.points(), tables.facts(*attributes), attributes, tombstone="NA"
        )
    )


def window_time_weighted_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the time-weighted mean of funds in each window, weighting each value by how long it was in effect."""
    tables = Warehouse(spark, sf_dir)
    windows = [Months(1), Months(6), Months(18)]
    return with_rawtime(
        time_weighted_means(tables.points(), tables.facts("funds"), "funds", windows)
    )


def peer_group_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each point's one-month spend with that of all other entities that were on the same plan."""
    tables = Warehouse(spark, sf_dir)
    comparison = peer_comparison(
        tables.points(), tables.facts("spend", "plan"), "spend", "plan", Months(1), "NA"
    )
    return with_rawtime(comparison).withColumnRenamed("group", "plan")


def window_category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the facts per channel in each point's six-month window."""
    tables = Warehouse(spark, sf_dir)
    return with_rawtime(
        category_counts(tables.points(), tables.facts("channel"), Months(6))
    )


def approx_window_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate distinct count of devices in each window."""
    return build_point_matrix(
        Warehouse(spark, sf_dir),
        FeaturePlan.grid("device:string", "count,distinct", [1, 12]),
    )


def approx_window_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate median and 90th percentile of spend over six months."""
    matrix = build_point_matrix(
        Warehouse(spark, sf_dir),
        FeaturePlan.grid("spend:double", "numbers,p50,p90", [6]),
    )
    return matrix.withColumnRenamed("spend_numbers_6", "n")


def build_point_matrix(tables: Warehouse, plan: FeaturePlan) -> DataFrame:
    return with_rawtime(
        point_features(tables.points(), tables.facts(*plan.attributes), plan)
    )


def build_label_matrix(tables: Warehouse, plan: FeaturePlan) -> DataFrame:
    return feature_matrix(tables.labels(), tables.facts(*plan.attributes), plan)
