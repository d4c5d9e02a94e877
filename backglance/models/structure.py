"""Unsupervised analysis of features: PCA, k-means segmentation and anomaly detection."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import as_column
from backglance.models.inputs import (
    column_means,
    model_inputs,
    weighted_sum,
    with_vector,
)
from backglance.models.moments import Moments
from backglance.operators.numbering import add_row_numbers
from backglance.plans.features import FeaturePlan
from backglance.sources.inputs import POINT_KEYS, with_rawtime
from backglance.sources.storage import (
    cached,
    checkpoint,
    create_small_dataframe,
    write_table,
)

LOADINGS_SCHEMA = "component int, feature string, loading double, eigenvalue double, variance_share double"


def principal_components(
    points: DataFrame,
    facts: DataFrame,
    plan: FeaturePlan,
    n_components: int,
    scores_path: str,
) -> DataFrame:
    """Write every point's component scores and return the loadings. Missing features are treated as 0.

    Each component is signed so that its largest-magnitude loading is positive. If the total variance is zero, no
    loadings are returned and the scores are 0.
    """
    with cached(
        model_inputs(points.select(*POINT_KEYS), facts, plan).fillna(0)
    ) as inputs:
        moments = Moments.of(inputs, plan.names)
        covariance = moments.covariance * moments.n / max(moments.n - 1, 1)
        components = dict(enumerate(_eigenpairs(covariance)[:n_components], start=1))
        scores = (
            weighted_sum(plan.names, vector, -vector @ moments.mean).alias(
                f"component_{component}"
            )
            for component, (_, vector) in components.items()
        )
        write_table(with_rawtime(inputs.select(*POINT_KEYS, *scores)), scores_path)
    total_variance = float(covariance.trace())
    rows = [
        (component, name, float(loading), variance, variance / total_variance)
        for component, (variance, vector) in components.items()
        for name, loading in zip(plan.names, vector, strict=True)
        if total_variance > 0
    ]
    return create_small_dataframe(points.sparkSession, rows, LOADINGS_SCHEMA)


def assign_segments(
    df: DataFrame, feature_names: Sequence[str], n_segments: int, seed: int = 0
) -> DataFrame:
    """Add ``segment``, the k-means cluster based on the given columns, which must have no missing values."""
    vectors = with_vector(checkpoint(df), feature_names)
    if vectors.isEmpty():
        return df.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=n_segments,
        seed=seed,
        initSteps=5,
        maxIter=100,
        tol=1e-3,
        predictionCol="segment",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def rank_anomalies(
    points: DataFrame, facts: DataFrame, plan: FeaturePlan, shrinkage: float = 0.05
) -> DataFrame:
    """Rank all points by the Mahalanobis distance of their features from the mean, most anomalous first.

    The distance also detects unusual combinations of typical values. ``main_feature`` is its largest contributor.
    Missing features are imputed with the mean. ``shrinkage`` shrinks correlations towards 0, so that nearly collinear
    features do not amplify noise.
    """
    names = plan.names
    with cached(model_inputs(points.select(*POINT_KEYS), facts, plan)) as inputs:
        means = column_means(inputs, names)
        centered = inputs.withColumns(
            {name: F.zeroifnull(as_column(name) - means[name]) for name in names}
        )
        covariance = Moments.of(centered, names).covariance
        precision = np.linalg.pinv(
            (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance))
        )

        deviations = [as_column(name) for name in names]
        contributions = F.array(
            *(
                deviation * weighted_sum(deviations, row)
                for deviation, row in zip(deviations, precision, strict=True)
            )
        )
        score = F.sqrt(F.abs(F.aggregate("shares", F.lit(0.0), lambda acc, x: acc + x)))
        max_contribution = F.array_max("shares")
        main_feature = F.when(
            max_contribution > 0,
            F.get(
                F.lit(names),
                F.array_position("shares", max_contribution).cast("int") - 1,
            ),
        )
        with_contributions = centered.select(*POINT_KEYS, contributions.alias("shares"))
        scored = with_contributions.select(
            *POINT_KEYS, score.alias("score"), main_feature.alias("main_feature")
        )
        return add_row_numbers(scored.orderBy(F.desc("score"), *POINT_KEYS), "place")


def _eigenpairs(covariance: np.ndarray) -> list[tuple[float, np.ndarray]]:
    """Return eigenpairs by descending eigenvalue, with each unit vector's largest-magnitude entry positive."""
    variances, vectors = np.linalg.eigh(covariance)
    pairs = zip(variances[::-1], vectors.T[::-1], strict=True)
    return [
        (max(float(variance), 0.0), vector * np.sign(max(vector, key=abs)))
        for variance, vector in pairs
    ]
