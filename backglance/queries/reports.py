"""Reports for feature selection and monitoring."""

from pyspark.sql import DataFrame, SparkSession

from backglance.operators.matrix import point_features
from backglance.plans.features import FeaturePlan
from backglance.plans.lookback import Months
from backglance.reports.matrices import (
    arrival_leakage,
    column_correlations,
    monthly_drift,
)
from backglance.reports.windows import (
    coverage,
    top_entities_by_pairs,
    outcome_correlations,
)
from backglance.sources.inputs import with_rawtime
from backglance.sources.warehouse import Warehouse

MAIN_FEATURES = "spend:double,funds:long,tier:int"


def arrival_leakage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag points where late-arriving facts make one-month spend differ from what was known at label time."""
    tables = Warehouse(spark, sf_dir)
    return with_rawtime(
        arrival_leakage(tables.points(), tables.facts("spend"), "spend", Months(1))
    )


def feature_coverage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many points have at least one value, per attribute and window length."""
    tables = Warehouse(spark, sf_dir)
    return coverage(tables.points(), tables.facts(), months=[1, 2, 4, 8, 12, 18, 24])


def feature_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report drift and fill rates by label month for the three-month means of spend, funds and tier."""
    tables = Warehouse(spark, sf_dir)
    plan = FeaturePlan.grid(MAIN_FEATURES, "mean", [3])
    return monthly_drift(
        point_features(tables.points(), tables.facts(*plan.attributes), plan),
        plan.names,
    )


def feature_outcome_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each attribute's count, min and max with the outcome for feature screening."""
    tables = Warehouse(spark, sf_dir)
    return outcome_correlations(tables.outcomes(), tables.facts(), months=[1, 6])


def feature_pair_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of 18 matrix columns to find redundant features."""
    tables = Warehouse(spark, sf_dir)
    plan = FeaturePlan.grid(MAIN_FEATURES, "count,mean", [1, 2, 6])
    return column_correlations(
        point_features(tables.points(), tables.facts(*plan.attributes), plan),
        plan.names,
    )


def heaviest_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 entities by number of point-fact pairs within an 18-month lookback window."""
    tables = Warehouse(spark, sf_dir)
    return top_entities_by_pairs(tables.points(), tables.facts(), Months(18), top=100)
