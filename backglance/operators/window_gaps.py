"""Compute the rank statistic ``PairwiseDistanceSum`` for skewed entities without sorting each window separately.

The values that can fall in a period's windows are range-partitioned into *bands*, each small enough for one task.
A task computes every window's count, total and pairwise distance sum within its band. Bands are ordered by value,
so the distances across bands can be derived from counts and totals alone.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backglance.functions.columns import (
    block_filter_pushdown,
    explode_structs,
    named_struct,
    cumulative_window,
)
from backglance.operators.skew import (
    BAND_ROWS,
    salted_join,
    get_int_setting,
    repartition_fixed_width,
)
from backglance.plans.lookback import Lookback
from backglance.sources.storage import checkpoint

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many values, a full distance matrix is faster than recursing further.
TABULATED_LENGTH = 96


def sum_pairwise_distances(
    points: DataFrame,
    facts: DataFrame,
    windows: Sequence[Lookback],
    value_col: Column,
    by: Sequence[str],
) -> DataFrame:
    """Sum pairwise distances into ``gaps`` for each distinct point, ``window_no`` and ``by`` group that has values."""
    series_keys = ["entity", *by]
    values = facts.select(
        *series_keys, "fact_time", value_col.cast("double").alias("x")
    )
    banded = _split_into_bands(
        block_filter_pushdown(values, "fact_time", "x").dropna(), series_keys, windows
    )
    band_summaries = _summarise_bands(
        points, banded, [*series_keys, "window_no", "period", "band"], windows
    )

    group_keys = [*series_keys, "label_time", "window_no"]
    n = F.col("n")
    base = F.col("base")
    all_bands = Window.partitionBy(*group_keys)
    below_minus_above = (
        2 * F.sum(n).over(cumulative_window(group_keys, "band"))
        - n
        - F.sum(n).over(all_bands)
    )
    total = F.col("total") + n * (base - F.min(base).over(all_bands))
    contributions = band_summaries.select(
        *group_keys, (F.col("gaps") + below_minus_above * total).alias("share")
    )
    return contributions.groupBy(*group_keys).agg(F.sum("share").alias("gaps"))


def _split_into_bands(
    values: DataFrame, series_keys: Sequence[str], windows: Sequence[Lookback]
) -> DataFrame:
    """Range-partition values into bands, copying each to its own period and the next, as labels in both can use it.

    Spark resamples the range boundaries on every recomputation, so the result is checkpointed.
    """
    periods = (
        named_struct(
            window_no=F.lit(window_no), period=window.period("fact_time") + offset
        )
        for window_no, window in enumerate(windows)
        for offset in (0, 1)
    )
    num_bands = max(
        1,
        math.ceil(
            values.count() * 2 * len(windows) / get_int_setting(values, BAND_ROWS)
        ),
    )
    return checkpoint(
        values.groupBy(*series_keys, "fact_time", "x")
        .agg(F.count("*").cast("double").alias("copies"))
        .select("*", explode_structs(periods))
        .repartitionByRange(
            num_bands, *series_keys, "window_no", "period", "x", "fact_time"
        )
        .withColumn("band", F.spark_partition_id())
    )


def _summarise_bands(
    points: DataFrame,
    banded: DataFrame,
    band: Sequence[str],
    windows: Sequence[Lookback],
) -> DataFrame:
    """Compute the count ``n``, ``total`` relative to ``base`` and distance sum ``gaps`` per non-empty window and band.

    If a period has more labels than ``BAND_ROWS``, they are salted into ``lots`` buckets, each with a copy of the band.
    """
    bounds = (
        named_struct(
            window_no=F.lit(window_no),
            period=window.period("label_time"),
            window_start=window.start("label_time"),
        )
        for window_no, window in enumerate(windows)
    )
    period_keys = ["entity", "window_no", "period"]
    cogroup_keys = [*band, "lot"]
    labels = points.select("*", explode_structs(bounds))
    num_salts = F.ceil(F.count("*") / get_int_setting(points, BAND_ROWS)).alias("lots")
    salt_counts = checkpoint(labels.groupBy(*period_keys).agg(num_salts))
    replicated = banded.join(salt_counts, period_keys).withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1))
    )
    # Aliasing assigns new expression IDs, which the two sides of a cogroup must not share.
    bands = banded.select(*band).distinct().join(salt_counts, period_keys)
    bands = bands.select(*(F.col(name).alias(name) for name in bands.columns))
    probes = salted_join(labels, bands, period_keys).withColumn(
        "lot", F.pmod(F.xxhash64("label_time"), F.col("lots"))
    )
    schema = probes.withColumns(
        dict.fromkeys(["base", "n", "total", "gaps"], F.lit(0.0))
    ).schema.toNullable()
    grouped_probes, grouped_values = (
        repartition_fixed_width(df, *cogroup_keys).groupBy(*cogroup_keys)
        for df in (probes, replicated)
    )
    return (
        grouped_probes.cogroup(grouped_values)
        .applyInArrow(_summarise_band, schema)
        .filter(F.col("n") > 0)
    )


def _summarise_band(asked: pa.Table, band: pa.Table) -> pa.Table:
    asked, band = asked.sort_by("label_time"), band.sort_by("fact_time")
    times, x, weights = (band[name].to_numpy() for name in ("fact_time", "x", "copies"))
    starts = np.searchsorted(times, asked["window_start"].to_numpy(), side="right")
    ends = np.searchsorted(times, asked["label_time"].to_numpy(), side="left")
    base, n, total = _slice_totals(x, weights, starts, ends)
    results = {
        "base": base,
        "n": n,
        "total": total,
        "gaps": slice_pairwise_distances(x, weights, np.zeros_like(x), starts, ends),
    }
    for name, values in results.items():
        asked = asked.append_column(name, pa.array(values, pa.float64()))
    return asked


def _slice_totals(
    x: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each slice's base (one of its values), count, and total relative to that base.

    Every window in a period spans the period's start. Summing outwards from there includes no values outside
    the window, so an earlier outlier causes no loss of precision.
    """
    pivot = ends.min(initial=len(x))
    left_base = x[max(pivot - 1, 0)]
    right_base = x[min(pivot, len(x) - 1)]
    left_count = _prefix_sums(weights[:pivot][::-1])[pivot - starts]
    left_total = _prefix_sums((weights * (x - left_base))[:pivot][::-1])[pivot - starts]
    right_count = _prefix_sums(weights[pivot:])[ends - pivot]
    right_total = _prefix_sums((weights * (x - right_base))[pivot:])[ends - pivot]
    base = np.where(right_count > 0, right_base, left_base)
    return (
        base,
        left_count + right_count,
        left_total + left_count * (left_base - base) + right_total,
    )


def slice_pairwise_distances(
    x: np.ndarray,
    weights: np.ndarray,
    acc_distances: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """For each slice ``[start, end)``, sum its ``acc_distances`` and the pairwise distances between its values.

    Adjacent slices overlap almost entirely. Their common overlap is sorted once and removed, and each remaining
    value's total distance to it is added to ``acc_distances``. Each half of the slices is then processed recursively.
    """
    if not np.any(starts < ends):
        return np.zeros(len(starts))
    low, high = starts.min(), ends.max()
    x, weights, acc_distances, starts, ends = (
        x[low:high],
        weights[low:high],
        acc_distances[low:high],
        starts - low,
        ends - low,
    )
    if len(x) <= TABULATED_LENGTH:
        terms = np.triu(np.abs(x[:, None] - x) * np.outer(weights, weights)) + np.diag(
            acc_distances
        )
        range_sums = (
            np.pad(terms, ((0, 1), (1, 0))).cumsum(axis=1)[::-1].cumsum(axis=0)[::-1]
        )
        return range_sums[starts, ends]
    overlap = slice(starts.max(), ends.min())
    if overlap.start < overlap.stop:
        distances = weights * _total_distances(x, x[overlap], weights[overlap])
        remaining = [
            np.delete(values, overlap)
            for values in (x, weights, acc_distances + distances)
        ]
        overlap_sum = acc_distances[overlap].sum() + distances[overlap].sum() / 2
        return overlap_sum + slice_pairwise_distances(
            *remaining, starts, ends - (overlap.stop - overlap.start)
        )
    halves = zip(np.array_split(starts, 2), np.array_split(ends, 2))
    return np.concatenate(
        [slice_pairwise_distances(x, weights, acc_distances, *half) for half in halves]
    )


def _total_distances(
    x: np.ndarray, others: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of absolute distances from each value in ``x`` to ``others``."""
    order = np.argsort(others)
    origin = others[order[len(order) // 2]]
    sorted_others = others[order] - origin
    offsets = x - origin
    counts = _prefix_sums(weights[order])
    totals = _prefix_sums(weights[order] * sorted_others)
    ranks = np.searchsorted(sorted_others, offsets)
    return offsets * (2 * counts[ranks] - counts[-1]) + totals[-1] - 2 * totals[ranks]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], np.cumsum(values)])
