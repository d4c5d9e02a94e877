"""Features with legacy semantics, for models that were trained on them and cannot be retrained yet.

They differ from the standard features in three ways:

* ``min``, ``max``, ``first`` and ``last`` return strings, and min/max compare lexicographically (``"9" > "10"``);
* a label that occurs ``k`` times counts each of its facts ``k`` times;
* ``stddev`` of a single value and ``skew`` of constant values are NaN instead of null.

Facts are never physically duplicated: each formula scales its statistics by the label point's ``copies`` column.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.aggregates import (
    EARLIEST_TEXT,
    NUMERIC_MAX,
    LATEST_TEXT,
    NUMERIC_MIN,
    SKEW_MOMENTS,
    VARIANCE_MOMENTS,
    STANDARD,
    NUMERIC_SUM,
    VALUE_COUNT,
    Aggregate,
    Formula,
    population_skew,
    value_formula,
)
from backglance.functions.columns import (
    alias_columns,
    as_column,
    explode_structs,
    quote_identifier,
    named_struct,
)
from backglance.functions.parsing import parse_number
from backglance.functions.statistics import Max, Min, VarianceMoments
from backglance.operators.matrix import point_features
from backglance.plans.features import FeaturePlan, PlanError
from backglance.sources.inputs import POINT_KEYS

NAN = float("nan")

# Relative and absolute tolerance for numeric comparisons. Smaller differences may be rounding error.
TOLERANCE = 1e-6


def _stddev(spread: Column) -> Column:
    copies = F.col("copies")
    n = copies * spread.n
    return F.when(n == 1, NAN).otherwise(
        F.sqrt(copies * VarianceMoments.squares(spread) / (n - 1))
    )


def _skew(shape: Column, least: Column, greatest: Column) -> Column:
    return F.when(least == greatest, NAN).otherwise(
        population_skew(shape, least, greatest)
    )


_LEGACY_AGGREGATES = STANDARD.plus(
    Aggregate("min", Formula([Min("value")])),
    Aggregate("max", Formula([Max("value")])),
    Aggregate("sum", Formula([NUMERIC_SUM], lambda total: F.col("copies") * total)),
    Aggregate("stddev", Formula([VARIANCE_MOMENTS], _stddev)),
    Aggregate("skew", Formula([SKEW_MOMENTS, NUMERIC_MIN, NUMERIC_MAX], _skew)),
    Aggregate.for_both_kinds(
        "count", Formula([VALUE_COUNT], lambda n: F.col("copies") * n, empty=0)
    ),
    Aggregate.for_both_kinds("first", value_formula(EARLIEST_TEXT)),
    Aggregate.for_both_kinds("last", value_formula(LATEST_TEXT)),
)


def build_legacy_matrix(
    labels: DataFrame, facts: DataFrame, plan: FeaturePlan
) -> DataFrame:
    """Compute a plan of standard aggregates with legacy semantics, returning one row per label with a valid time."""
    features = point_features(
        _count_labels_per_point(labels), facts, _to_legacy_plan(plan)
    )
    label_columns = [name for name in labels.columns if name != "label_time"]
    return labels.join(features, POINT_KEYS).select(
        *map(quote_identifier, label_columns + plan.names)
    )


def compare_with_legacy(
    labels: DataFrame, facts: DataFrame, plan: FeaturePlan
) -> DataFrame:
    """Count, per ``feature``, how many of the ``n_rows`` label rows differ between legacy and standard semantics.

    A feature whose ``n_changed`` is zero can be migrated without retraining. For numeric features, legacy strings
    are parsed as numbers before comparison. Both versions are computed in a single pass over the facts.
    """
    legacy_names = {name: f"legacy {name}" for name in plan.names}
    legacy_plan = FeaturePlan(
        tuple(
            replace(column, name=legacy_names[column.name])
            for column in _to_legacy_plan(plan)
        )
    )
    features = point_features(
        _count_labels_per_point(labels), facts, plan + legacy_plan
    )
    dtypes = dict(features.dtypes)

    def has_changed(name: str) -> Column:
        standard = as_column(name)
        legacy = as_column(legacy_names[name])
        if dtypes[name] == "string":
            return ~standard.eqNullSafe(legacy)
        legacy_number = (
            parse_number(legacy) if dtypes[legacy_names[name]] == "string" else legacy
        )
        exceeds_tolerance = F.abs(legacy_number - standard) > TOLERANCE * (
            1 + F.abs(standard)
        )
        return F.coalesce(exceeds_tolerance, standard.isNotNull() | legacy.isNotNull())

    comparisons = (
        named_struct(feature=F.lit(name), differs=has_changed(name))
        for name in plan.names
    )
    n_rows = F.sum("copies")
    n_changed = F.sum(F.when(F.col("differs"), F.col("copies")).otherwise(0))
    metrics = {
        "n_rows": n_rows,
        "n_changed": n_changed,
        "changed_share": n_changed / n_rows,
    }
    return (
        features.select("copies", explode_structs(comparisons))
        .groupBy("feature")
        .agg(*alias_columns(metrics))
    )


def _count_labels_per_point(labels: DataFrame) -> DataFrame:
    return labels.groupBy(*POINT_KEYS).agg(F.count("*").alias("copies"))


def _to_legacy_plan(plan: FeaturePlan) -> FeaturePlan:
    unsupported = sorted(
        {
            column.aggregate.name
            for column in plan
            if column.aggregate not in STANDARD.values()
        }
    )
    if unsupported:
        raise PlanError(f"there is no legacy version of {', '.join(unsupported)}")
    return FeaturePlan(
        tuple(
            replace(column, aggregate=_LEGACY_AGGREGATES[column.aggregate.name])
            for column in plan
        )
    )
