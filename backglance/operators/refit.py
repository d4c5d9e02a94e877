"""Iterative per-group estimators: robust trend fitting and sigma clipping."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backglance.functions.columns import alias_columns, as_column, block_filter_pushdown
from backglance.functions.times import MICROS_PER_DAY, epoch_micros
from backglance.operators.skew import find_skewed_groups
from backglance.sources.storage import cached, checkpoint

# Prevents a value exactly on a clipping bound from being dropped due to floating-point error.
CLIPPING_MARGIN = 1 + 1e-12


@dataclass(frozen=True)
class IterationStep:
    """One pass over a group's rows, with the group's current state available as extra columns.

    ``totals`` holds aggregate expressions over the rows. ``state`` defines the complete next state in terms of those
    aggregates and the current state.
    """

    totals: Mapping[str, Column]
    state: Mapping[str, Column]


def run_iterations(
    df: DataFrame, keys: Sequence[str], steps: Sequence[IterationStep]
) -> DataFrame:
    """Run the steps and return each group's keys and final state. Rows with a null in any column are skipped.

    Non-skewed groups are shuffled once and run all steps within one task. Skewed groups are never colocated: their
    rows stay cached in their existing partitions, and only aggregates and states are exchanged.
    """
    skewed_keys = find_skewed_groups(df, keys)
    df = block_filter_pushdown(
        df, *(name for name in df.columns if name not in keys)
    ).dropna()
    non_skewed_states = _run_colocated(skewed_keys.light(df), keys, steps)
    if not skewed_keys:
        return non_skewed_states
    return non_skewed_states.unionByName(
        _run_distributed(
            skewed_keys.heavy(df), keys, steps, are_few=skewed_keys.unlisted is None
        )
    )


def robust_trend(
    facts: DataFrame,
    keys: Sequence[str],
    value_column: Column | str = "value_num",
    refits: int = 10,
) -> DataFrame:
    """Fit an outlier-resistant linear trend for each group with values at two or more distinct timestamps.

    The result has ``n``, the ordinary least-squares slope ``plain_gradient`` and the robust slope ``gradient``, both
    in units per day. Each refit uses weighted least squares with Huber weights: 1 for residuals up to the mean
    absolute residual, and that mean divided by the absolute residual for larger ones.
    """
    observations = facts.select(
        *keys,
        (epoch_micros("fact_time") / MICROS_PER_DAY).alias("x"),
        as_column(value_column).alias("y")
    )
    fitted = run_iterations(
        observations, keys, [_least_squares_step(), *_weighted_refit_steps() * refits]
    )
    return fitted.filter(F.isnotnull("plain_gradient")).select(
        *keys, "n", "plain_gradient", "gradient"
    )


def clipped_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: Column | str = "value_num",
    deviations: float = 3,
    most_clips: int = 10,
) -> DataFrame:
    """Compute each group's mean and standard deviation after iterative sigma clipping.

    Each round drops values more than ``deviations`` sample standard deviations from the mean of the remaining values.
    The result has ``n``, ``n_kept``, ``rounds`` (the rounds that dropped a value), ``kept_mean`` and ``kept_stddev``.
    """
    y, size = F.col("y"), F.col("size")
    initial_step = _clipping_step(y, deviations, n=size, clips=F.lit(0))
    inliers = F.when(y.between(F.col("low"), F.col("high")), y)
    clip_step = _clipping_step(
        inliers,
        deviations,
        n=F.col("n"),
        clips=F.col("rounds") + (size < F.col("n_kept")).cast("int"),
    )
    values = df.select(*keys, as_column(value_column).alias("y"))
    return run_iterations(values, keys, [initial_step, *[clip_step] * most_clips]).drop(
        "low", "high"
    )


def _least_squares_step() -> IterationStep:
    """Build the least-squares step, which fits a slope (``gradient``) and a ``level`` at the mean time (``centre``)."""
    aggregations = {
        "size": F.count("*"),
        "earliest": F.min("x"),
        "latest": F.max("x"),
        "mean_x": F.avg("x"),
        "mean_y": F.avg("y"),
        "variance": F.var_pop("x"),
        "covariance": F.covar_pop("x", "y"),
    }
    gradient = F.try_divide("covariance", "variance")
    state = {
        "n": F.col("size"),
        "plain_gradient": F.when(F.col("earliest") < F.col("latest"), gradient),
        "centre": F.col("mean_x"),
        "level": F.col("mean_y"),
        "gradient": gradient,
    }
    return IterationStep(aggregations, state)


def _weighted_refit_steps() -> list[IterationStep]:
    """Build the two steps of one iteratively reweighted least squares (IRLS) refit.

    The first estimates the scale of the residuals ``r``. The second updates the line with a weighted regression of
    ``r`` on the centred time ``u``.
    """
    fit = {
        name: F.col(name)
        for name in ("n", "plain_gradient", "centre", "level", "gradient")
    }
    u = F.col("x") - fit["centre"]
    r = F.col("y") - fit["level"] - fit["gradient"] * u
    scale_step = IterationStep(
        {"mean_residual": F.avg(F.abs(r))}, fit | {"scale": F.col("mean_residual")}
    )

    w = F.when(F.abs(r) <= F.col("scale"), 1.0).otherwise(F.col("scale") / F.abs(r))
    terms = {
        "sum_w": w,
        "sum_u": w * u,
        "sum_r": w * r,
        "sum_uu": w * u * u,
        "sum_ur": w * u * r,
    }
    sum_w, sum_u, sum_r, sum_uu, sum_ur = map(F.col, terms)
    gradient_delta = F.try_divide(
        sum_ur - sum_u * sum_r / sum_w, sum_uu - sum_u * sum_u / sum_w
    )
    updates = {
        "level": fit["level"] + (sum_r - gradient_delta * sum_u) / sum_w,
        "gradient": fit["gradient"] + gradient_delta,
    }
    return [
        scale_step,
        IterationStep(
            {name: F.sum(term) for name, term in terms.items()}, fit | updates
        ),
    ]


def _clipping_step(
    inliers: Column, deviations: float, n: Column, clips: Column
) -> IterationStep:
    """Build a step that summarises ``inliers`` and sets the ``low`` and ``high`` bounds for the next round."""
    agg_functions = {
        "size": F.count,
        "mean": F.avg,
        "deviation": F.stddev_samp,
        "least": F.min,
        "greatest": F.max,
    }
    size, mean, stddev, min_value, max_value = map(F.col, agg_functions)
    has_variance = min_value < max_value
    threshold = deviations * CLIPPING_MARGIN * stddev
    state = {
        "n": n,
        "n_kept": size,
        "rounds": clips,
        "kept_mean": mean,
        "kept_stddev": F.when(has_variance, stddev).when(size > 1, 0.0),
        "low": F.when(has_variance, F.greatest(min_value, mean - threshold)).otherwise(
            min_value
        ),
        "high": F.when(has_variance, F.least(max_value, mean + threshold)).otherwise(
            max_value
        ),
    }
    return IterationStep(
        {name: function(inliers) for name, function in agg_functions.items()}, state
    )


def _run_colocated(
    df: DataFrame, keys: Sequence[str], steps: Sequence[IterationStep]
) -> DataFrame:
    input_columns = df.columns
    group_window = Window.partitionBy(*keys)
    state_columns = []
    for step in steps[:-1]:
        with_totals = df.withColumns(
            {
                name: agg_expr.over(group_window)
                for name, agg_expr in step.totals.items()
            }
        )
        df = with_totals.select(*input_columns, *alias_columns(step.state))
        state_columns = list(step.state)
    return _next_state(df, keys, state_columns, steps[-1])


def _run_distributed(
    df: DataFrame, keys: Sequence[str], steps: Sequence[IterationStep], are_few: bool
) -> DataFrame:
    """Run the steps for skewed groups, joining one small state row per key back to the data after each step.

    States are broadcast for up to ``skew.MOST_HEAVY_KEYS`` keys; beyond that, a regular join is used.
    """
    with cached(df):
        with_state, state_columns = df, []
        for step in steps:
            states = _next_state(with_state, keys, state_columns, step)
            states = (
                df.sparkSession.createDataFrame(states.toArrow())
                if are_few
                else checkpoint(states)
            )
            with_state, state_columns = df.join(
                F.broadcast(states) if are_few else states, list(keys)
            ), list(step.state)
    return states


def _next_state(
    df: DataFrame,
    keys: Sequence[str],
    state_columns: Sequence[str],
    step: IterationStep,
) -> DataFrame:
    current_state = {name: F.any_value(name) for name in state_columns}
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(current_state | step.totals))
        .select(*keys, *alias_columns(step.state))
    )
