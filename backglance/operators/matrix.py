"""Feature matrices: one row per label, one column per entry of a ``FeaturePlan``.

Inputs use the schemas produced by ``sources.inputs``: labels have ``entity`` and ``label_time``, and facts have
``entity``, ``attribute``, ``value``, ``value_num`` and ``fact_time``. Building a matrix triggers one small job to
count the rows per entity, and a second if any entities are skewed; the matrix itself is evaluated lazily.
"""

import math
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import as_column, quote_identifier
from backglance.functions.parsing import NUMBER_PATTERN
from backglance.operators.layout import NOT_APPLICABLE, Layout
from backglance.operators.windows import summarise_windows
from backglance.plans.features import FeaturePlan
from backglance.sources.inputs import POINT_KEYS


def feature_matrix(
    labels: DataFrame,
    facts: DataFrame,
    plan: FeaturePlan,
    not_applicable: str | None = NOT_APPLICABLE,
) -> DataFrame:
    """Return every label row with its original columns, except ``label_time``, followed by the plan's features.

    Features are computed per distinct point, so duplicate labels do not inflate the aggregates. A label with a null
    timestamp gets empty windows. ``not_applicable`` fills the columns whose aggregate does not apply to their feature.
    """
    layout = Layout(plan, not_applicable)
    label_columns = [column for column in labels.columns if column != "label_time"]
    if layout.sources:
        # This join is many-to-one, so adaptive query execution (AQE) can split a heavily duplicated point.
        labels = labels.join(
            _compute_window_results(
                labels.select(*POINT_KEYS), facts, layout, keep_points=False
            ),
            POINT_KEYS,
            "left",
        )
    return layout.to_columns(labels, label_columns)


def point_features(points: DataFrame, facts: DataFrame, plan: FeaturePlan) -> DataFrame:
    """Return each distinct row of ``points`` with a non-null entity and timestamp, followed by the plan's features.

    This avoids the final join in ``feature_matrix``. Extra point columns are passed through the window join
    instead, so keep them to a minimum and make sure their names do not collide with fact columns.
    """
    layout = Layout(plan)
    if not layout.sources:
        return layout.to_columns(
            points.dropna(subset=POINT_KEYS).distinct(), points.columns
        )
    return layout.to_columns(
        _compute_window_results(points, facts, layout, keep_points=True), points.columns
    )


def replace_nulls(
    matrix: DataFrame, plan: FeaturePlan, replacement: str | None
) -> DataFrame:
    """Fill nulls in feature columns only. A numeric replacement preserves their types; any other casts to string."""
    if replacement is None:
        return matrix
    is_numeric = bool(re.fullmatch(NUMBER_PATTERN, replacement)) and math.isfinite(
        float(replacement)
    )
    dtypes = dict(matrix.dtypes)

    def fill_column(name: str) -> Column:
        if is_numeric and dtypes[name] != "string":
            return F.coalesce(
                quote_identifier(name), F.lit(float(replacement)).try_cast(dtypes[name])
            )
        return F.coalesce(as_column(name).cast("string"), F.lit(replacement))

    return matrix.withColumns({name: fill_column(name) for name in plan.names})


def to_long(
    matrix: DataFrame,
    id_columns: Sequence[Column | str],
    feature_names: Sequence[str],
    data_type: str = "double",
    stored_as: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the named features into rows of ``id_columns``, ``feature`` and ``result``, including nulls.

    ``stored_as`` gives the column names in the matrix if they differ from the output ``feature_names``.
    """
    unpivoted = matrix.select(
        *id_columns,
        F.posexplode(as_array(stored_as or feature_names, data_type)).alias(
            "feature", "result"
        ),
    )
    return unpivoted.withColumn(
        "feature", F.get(F.lit(list(feature_names)).cast("array<string>"), "feature")
    )


def as_array(column_names: Sequence[str], data_type: str = "double") -> Column:
    """Combine the named numeric columns into one array column."""
    return F.array(*map(quote_identifier, column_names)).cast(f"array<{data_type}>")


def _compute_window_results(
    points: DataFrame, facts: DataFrame, layout: Layout, keep_points: bool
) -> DataFrame:
    gather = partial(layout.gather, keys=points.columns)
    return summarise_windows(
        points,
        layout.source_facts(facts),
        layout.request(keep_points),
        per_point=gather,
    )
