"""Point-in-time feature matrices from an entity-attribute-value-time log, on Spark."""

from backglance.functions.aggregates import (
    BUILT_IN,
    STANDARD,
    Aggregate,
    Catalog,
    Formula,
    decayed,
)
from backglance.functions.statistics import Count, Earliest, Latest, Max, Min, Sum
from backglance.operators.cutoffs import features_at
from backglance.operators.matrix import feature_matrix, point_features, replace_nulls
from backglance.plans.dictionary import Dictionary
from backglance.plans.features import (
    Feature,
    FeatureColumn,
    FeaturePlan,
    Kind,
    PlanError,
)
from backglance.plans.lookback import Days, Months
from backglance.sources.inputs import prepare_facts, prepare_labels
from backglance.sources.wide import WideTable

__all__ = [
    "BUILT_IN",
    "STANDARD",
    "Aggregate",
    "Catalog",
    "Count",
    "Days",
    "Dictionary",
    "Earliest",
    "Feature",
    "FeatureColumn",
    "FeaturePlan",
    "Formula",
    "Kind",
    "Latest",
    "Max",
    "Min",
    "Months",
    "PlanError",
    "Sum",
    "WideTable",
    "decayed",
    "feature_matrix",
    "features_at",
    "point_features",
    "prepare_facts",
    "prepare_labels",
    "replace_nulls",
]
