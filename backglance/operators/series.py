"""Per-group statistics: geometric mean and rank regression.

``value_column`` is a numeric column or expression; rows where it is null are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backglance.functions.aggregates import BUILT_IN
from backglance.functions.columns import (
    alias_columns,
    as_column,
    block_filter_pushdown,
    cumulative_window,
)
from backglance.functions.student import critical_value, two_sided_p_value
from backglance.operators.skew import find_skewed_groups


def geometric_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_column: Column | str,
    nulls_as_zero: bool = False,
) -> DataFrame:
    """Compute each group's value count ``n`` and ``geo_mean``, the n-th root of the product of its values.

    A single value is returned unchanged. Otherwise, any zero yields 0 and a negative product yields NaN.
    ``nulls_as_zero`` treats nulls as 0.
    """
    values = _select_numeric_values(
        df,
        keys,
        F.zeroifnull(as_column(value_column)) if nulls_as_zero else value_column,
    )
    mean = BUILT_IN["geomean"].continuous.over_group()
    return values.groupBy(*keys).agg(F.count("*").alias("n"), mean.alias("geo_mean"))


def rank_regression(
    df: DataFrame, keys: Sequence[str], value_column: Column | str, errors: bool = False
) -> DataFrame:
    """Fit a least-squares regression of exact rank (0 to n - 1, ascending) on value for each group.

    The result has ``n``, ``slope``, ``intercept`` and ``r2``; the last three are null for groups with fewer than two
    distinct values. A steep slope indicates tightly clustered values, and an ``r2`` near 1 evenly spaced ones.

    ``errors`` adds the fit's ``mean_square_error`` and the standard errors ``slope_error`` and ``intercept_error``,
    which require at least three values.
    """
    skewed_keys = find_skewed_groups(df, keys)
    moments = _rank_moments(
        _select_numeric_values(skewed_keys.light(df), keys, value_column), keys
    )
    if skewed_keys:
        moments = moments.unionByName(
            _rank_moments_by_band(
                _select_numeric_values(skewed_keys.heavy(df), keys, value_column), keys
            )
        )

    n, mean, sxx, sxy = map(F.col, ("n", "mean", "sxx", "sxy"))
    slope = F.when(F.col("varies"), F.try_divide(sxy, sxx))
    syy = n * (n * n - 1) / 12
    fit = {
        "n": n.cast("bigint"),
        "slope": slope,
        "intercept": (n - 1) / 2 - slope * mean,
        "r2": F.try_divide(slope * sxy, syy),
    }
    if errors:
        mse = F.when(n > 2, F.abs(syy - slope * sxy) / (n - 2))
        fit["mean_square_error"] = mse
        fit["slope_error"] = F.sqrt(F.try_divide(mse, sxx))
        fit["intercept_error"] = F.sqrt(mse * (1 / n + F.try_divide(mean * mean, sxx)))
    return moments.select(*keys, *alias_columns(fit))


def slope_significance(fits: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add ``slope_half_width`` and ``significance`` to rank regressions computed with ``errors``.

    These are the half-width of the slope's confidence interval and the two-sided p-value for the null hypothesis of
    zero slope. Both are 0 for a perfect fit.
    """
    standard_error = F.col("slope_error")
    degrees_of_freedom = F.when(standard_error.isNotNull(), F.col("n") - 2)
    t_statistic = F.when(standard_error > 0, F.col("slope") / standard_error).otherwise(
        float("inf")
    )
    half_width = standard_error * critical_value(degrees_of_freedom, confidence)
    return fits.withColumns(
        {
            "slope_half_width": half_width,
            "significance": two_sided_p_value(t_statistic, degrees_of_freedom),
        }
    )


def _select_numeric_values(
    df: DataFrame, keys: Sequence[str], value_column: Column | str
) -> DataFrame:
    values = df.select(*keys, as_column(value_column).cast("double").alias("value_num"))
    return block_filter_pushdown(values, "value_num").filter(F.isnotnull("value_num"))


def _rank_moments(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group moments: the centred sums of squares (``sxx``) and of value-rank cross products (``sxy``)."""
    n = F.count("*").cast("double")
    rank_window = cumulative_window(keys, "value_num")
    shifted_value = F.col("value_num") - F.min("value_num").over(rank_window)
    ranked = values.withColumns(
        {"position": F.row_number().over(rank_window), "height": shifted_value}
    )
    return ranked.groupBy(*keys).agg(
        n.alias("n"),
        (F.min("value_num") < F.max("value_num")).alias("varies"),
        F.avg("value_num").alias("mean"),
        (F.var_pop("height") * n).alias("sxx"),
        (F.covar_pop("height", "position") * n).alias("sxy"),
    )


def _rank_moments_by_band(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute rank moments for groups of any size by offsetting each band's ranks by the row count of lower bands."""
    size = F.col("size")
    band_mean = F.col("band_mean")
    group_window = Window.partitionBy(*keys)
    n, total = F.sum(size), F.sum(size * band_mean)
    offsets = {
        "dx": band_mean - total.over(group_window) / n.over(group_window),
        "dy": n.over(cumulative_window(keys, "band"))
        - (size + n.over(group_window)) / 2,
    }
    dx, dy = map(F.col, offsets)
    with_offsets = _band_moments(values, keys).withColumns(offsets)
    return with_offsets.groupBy(*keys).agg(
        n.alias("n"),
        (F.sum("n_distinct") > 1).alias("varies"),
        (total / n).alias("mean"),
        F.sum(F.col("sxx") + size * dx * dx).alias("sxx"),
        F.sum(F.col("sxy") + size * dx * dy).alias("sxy"),
    )


def _band_moments(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each distinct value, range-partition the values into bands, and compute rank moments within each band.

    Tied values have consecutive ranks, so assigning them their average rank gives the same moments.
    """
    band_keys = [*keys, "band"]
    frequency, shifted_value, rank = map(F.col, ("copies", "height", "position"))
    value_counts = values.groupBy(*keys, "value_num").agg(
        F.count("*").cast("double").alias("copies")
    )
    banded = value_counts.repartitionByRange(*keys, "value_num").withColumn(
        "band", F.spark_partition_id()
    )
    rank_window = cumulative_window(band_keys, "value_num")
    ranked = banded.select(
        "*",
        (F.col("value_num") - F.min("value_num").over(rank_window)).alias("height"),
        (F.sum(frequency).over(rank_window) - (frequency + 1) / 2).alias("position"),
    )
    size = F.sum(frequency)
    shifted_sum = F.sum(frequency * shifted_value)
    return ranked.groupBy(*band_keys).agg(
        size.alias("size"),
        F.count("*").alias("n_distinct"),
        (F.min("value_num") + shifted_sum / size).alias("band_mean"),
        (
            F.sum(frequency * shifted_value * shifted_value)
            - shifted_sum * shifted_sum / size
        ).alias("sxx"),
        (F.sum(frequency * shifted_value * rank) - shifted_sum * (size - 1) / 2).alias(
            "sxy"
        ),
    )
