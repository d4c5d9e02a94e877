"""Linear models bundled with their feature plan."""

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.aggregates import BUILT_IN, Catalog
from backglance.functions.columns import quote_identifier
from backglance.models.inputs import logistic, weighted_sum, with_vector
from backglance.models.moments import Moments
from backglance.plans.features import FeaturePlan
from backglance.sources.location import Location
from backglance.sources.storage import write_json

# Training runs dozens of short iterations; scheduling overhead would dominate with smaller partitions.
TRAINING_ROWS_PER_TASK = 250_000

_INVERSE_LINKS = {"logit": logistic, "log": F.exp}


@dataclass(frozen=True)
class LinearModel:
    """Linear model over ``model_inputs`` columns. A missing input is imputed from ``fills`` or else yields null."""

    plan: FeaturePlan
    link: str
    intercept: float
    weights: Mapping[str, float]
    n_train: int
    fills: Mapping[str, float] = field(default_factory=dict)

    def prediction(self) -> Column:
        inputs = [
            F.coalesce(quote_identifier(name), F.lit(self.fills.get(name)))
            for name in self.weights
        ]
        return _INVERSE_LINKS[self.link](
            weighted_sum(inputs, list(self.weights.values()), self.intercept)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its feature plan as a JSON file."""
        write_json(spark, vars(self) | {"plan": self.plan.to_records()}, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, catalog: Catalog = BUILT_IN
    ) -> "LinearModel":
        payload = json.loads(Location(spark, path).read_text())
        return cls(
            **payload | {"plan": FeaturePlan.from_records(payload["plan"], catalog)}
        )


def fit_outcome(
    inputs: DataFrame, plan: FeaturePlan, penalty: float
) -> LinearModel | None:
    """Fit a logistic regression of ``outcome``, minimizing mean log loss plus ``penalty`` times the squared weights.

    Rows with a missing outcome or input are dropped. Returns None unless both classes remain. Cache ``inputs`` first.
    """
    complete_rows = inputs.dropna(
        subset=["outcome", *map(quote_identifier, plan.names)]
    )
    n_train, n_positive = complete_rows.agg(
        F.count("*"), F.count_if(F.col("outcome") == 1)
    ).first()
    if n_positive in (0, n_train):
        return None
    examples = with_vector(complete_rows, plan.names).select("features", "outcome")
    # MLlib's L2 penalty is half of ``regParam`` times the squared weights.
    estimator = LogisticRegression(
        labelCol="outcome",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-8,
        maxIter=200,
    )
    model = estimator.fit(
        examples.coalesce(math.ceil(n_train / TRAINING_ROWS_PER_TASK))
    )
    return LinearModel(
        plan,
        "logit",
        model.intercept,
        _by_name(plan, model.coefficients.toArray()),
        n_train,
    )


def fit_loss(
    inputs: DataFrame, plan: FeaturePlan, penalty: float
) -> LinearModel | None:
    """Fit a ridge regression of log ``loss`` on complete rows with a positive loss. Returns None if there are none."""
    complete_rows = inputs.filter(F.col("loss") > 0).dropna(
        subset=list(map(quote_identifier, plan.names))
    )
    moments = Moments.of(
        complete_rows.withColumn("log_loss", F.log("loss")), [*plan.names, "log_loss"]
    )
    if moments.n == 0:
        return None
    intercept, weights = moments.ridge(plan.names, "log_loss", penalty)
    return LinearModel(plan, "log", intercept, _by_name(plan, weights), moments.n)


def _by_name(plan: FeaturePlan, weights: Iterable[float]) -> dict[str, float]:
    return dict(zip(plan.names, map(float, weights), strict=True))
