"""Forward selection of the features that jointly best explain the outcome.

Every least-squares fit is derived from the column moments, so the data is scanned once regardless of the number of fits.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame

from backglance.models.inputs import model_inputs
from backglance.models.moments import Moments
from backglance.plans.features import FeaturePlan
from backglance.sources.inputs import POINT_KEYS
from backglance.sources.storage import create_small_dataframe

# Candidates whose R-squared gains are within this tolerance count as tied.
TIE_TOLERANCE = 1e-9

# A candidate with less than this fraction of its variance unexplained is collinear with the selected features.
COLLINEARITY_TOLERANCE = 1e-10


def forward_select_features(
    outcomes: DataFrame, facts: DataFrame, plan: FeaturePlan, steps: int
) -> DataFrame:
    """Select the ``feature`` that increases ``r2`` most at each ``step``, breaking ties by ascending name.

    Missing features are treated as 0. The result is empty unless both classes are present.
    """
    labeled_points = outcomes.dropna(subset="outcome").select(*POINT_KEYS, "outcome")
    names = sorted(plan.names)
    covariance = Moments.of(
        model_inputs(labeled_points, facts, plan), [*names, "outcome"]
    ).covariance
    selected = islice(_greedy_order(covariance), steps)
    rows = [
        (step, names[index], r2) for step, (index, r2) in enumerate(selected, start=1)
    ]
    return create_small_dataframe(
        outcomes.sparkSession, rows, "step int, feature string, r2 double"
    )


def _greedy_order(covariance: np.ndarray) -> Iterator[tuple[int, float]]:
    """Yield feature indices in selection order, with the cumulative R-squared.

    Each selected feature is regressed out of the other features and the target, which is the last column.
    """
    residual, candidates, r2 = covariance.copy(), list(range(len(covariance) - 1)), 0.0
    while candidates and covariance[-1, -1] > 0:
        non_collinear = {
            i
            for i in candidates
            if residual[i, i] > COLLINEARITY_TOLERANCE * covariance[i, i]
        }
        gains = {
            i: (
                residual[i, -1] ** 2 / residual[i, i] / covariance[-1, -1]
                if i in non_collinear
                else 0.0
            )
            for i in candidates
        }
        best = next(
            i for i in candidates if gains[i] >= max(gains.values()) - TIE_TOLERANCE
        )
        if best in non_collinear:
            residual -= np.outer(residual[best], residual[best]) / residual[best, best]
        candidates.remove(best)
        r2 += float(gains[best])
        yield best, r2
