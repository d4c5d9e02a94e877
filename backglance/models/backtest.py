"""Walk-forward backtesting: retrain the outcome model on data available at each period's start, then evaluate it."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import quote_identifier
from backglance.functions.times import timestamp_literal
from backglance.models.inputs import model_inputs, weighted_sum
from backglance.models.linear import fit_outcome
from backglance.models.risk import area_under_roc
from backglance.plans.features import FeaturePlan
from backglance.sources.inputs import POINT_KEYS
from backglance.sources.storage import cached, create_small_dataframe

REPORT_SCHEMA = (
    "period_start date, n_train bigint, n_test bigint, log_loss double, auc double"
)


def backtest(
    labels: DataFrame,
    facts: DataFrame,
    plan: FeaturePlan,
    bounds: Sequence[datetime],
    penalty: float,
) -> DataFrame:
    """Return train and test counts, mean log loss and ROC AUC for each period between consecutive ``bounds``.

    Both labels and facts need ``landed_at``, and the labels' ``outcome`` is a string. Features use the facts that had
    landed by the label time; training uses the outcomes that had landed by the period's start. Points with a missing
    input are dropped. Both metrics are null unless the train and test sets each contain both classes.
    """
    outcome_values = {"bad_since": "1", "good_since": "0"}
    outcome = F.col("outcome")
    first_landed = (
        F.min(F.when(outcome == value, F.col("landed_at"))).alias(name)
        for name, value in outcome_values.items()
    )
    points = (
        labels.filter(outcome.isin(*outcome_values.values()))
        .groupBy(*POINT_KEYS)
        .agg(*first_landed)
    )
    features = model_inputs(
        points, facts.withColumnRenamed("landed_at", "known_at"), plan
    )

    label_time = F.col("label_time")
    periods = [
        (timestamp_literal(start), timestamp_literal(end))
        for start, end in pairwise(bounds)
    ]
    test_filters = [
        (label_time >= start) & (label_time < end) for start, end in periods
    ]
    with cached(
        features.dropna(subset=list(map(quote_identifier, plan.names)))
    ) as inputs:
        predictions = []
        for period, (start, _) in enumerate(periods):
            model = fit_outcome(
                inputs.withColumn("outcome", _outcome_as_of(start)), plan, penalty
            )
            if model is not None:
                score = weighted_sum(
                    list(model.weights), list(model.weights.values()), model.intercept
                )
                result_columns = {
                    "period": F.lit(period),
                    "score": score,
                    "outcome": F.isnotnull("bad_since").cast("int"),
                }
                predictions.append(
                    inputs.filter(test_filters[period]).withColumns(result_columns)
                )
        metrics = (
            _compute_metrics(reduce(DataFrame.union, predictions))
            if predictions
            else {}
        )
        train_counts = (F.count(_outcome_as_of(start)) for start, _ in periods)
        split_sizes = inputs.agg(
            *map(F.array, train_counts, map(F.count_if, test_filters))
        ).first()
    rows = [
        (bounds[period].date(), *sizes, *metrics.get(period, (None, None)))
        for period, sizes in enumerate(split_sizes)
    ]
    return create_small_dataframe(labels.sparkSession, rows, REPORT_SCHEMA)


def _outcome_as_of(cutoff: Column) -> Column:
    """Return the outcome known before ``cutoff``, or null if it is unknown or the label time is not earlier."""
    outcome = F.when(F.col("bad_since") < cutoff, 1).when(
        F.col("good_since") < cutoff, 0
    )
    return F.when(F.col("label_time") < cutoff, outcome)


def _compute_metrics(predictions: DataFrame) -> dict[int, tuple[float, float]]:
    """Compute log loss and ROC AUC for each period that contains both classes. ``score`` is a logit."""
    score = F.col("score")
    loss = (
        F.greatest(score, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(score)))
        - F.col("outcome") * score
    )
    metrics = (
        predictions.groupBy("period")
        .agg(F.avg(loss).alias("loss"))
        .join(area_under_roc(predictions, ["period"]), "period")
    )
    return {row.period: (row.loss, row.auc) for row in metrics.dropna().collect()}
