"""Fourier analysis of the fact log, per label window and across the whole log."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import explode_structs, quote_identifier, named_struct
from backglance.functions.statistics import Sum
from backglance.functions.times import (
    SECONDS_PER_DAY,
    timestamp_literal,
    seconds_between,
)
from backglance.operators import fourier
from backglance.operators.skew import find_skewed_entities, repartition_fixed_width
from backglance.operators.window_scan import BACKWARDS, FORWARDS, scan_days
from backglance.operators.windows import (
    WindowRequest,
    in_span,
    join_windows,
    drop_incomplete_points,
    validate_inputs,
)
from backglance.plans.lookback import Days
from backglance.sources.inputs import filter_valid_facts, in_date_range
from backglance.sources.storage import create_small_dataframe

SECONDS_PER_HOUR = 3600


def window_amplitudes(
    points: DataFrame, facts: DataFrame, days: int, cycles: Mapping[str, int]
) -> DataFrame:
    """Compute the Fourier magnitudes of each distinct point's daily totals over the last ``days`` days.

    Daily bins are aligned to the window start, not to midnight. ``cycles`` maps each output column name to its number
    of cycles per window. An empty window yields zeros.
    """
    facts = facts.filter(in_span(points, facts, [Days(days)]))
    points, amounts = validate_inputs(
        points, facts.select("entity", "fact_time", F.col("value_num").alias("amount"))
    )
    keys = [quote_identifier(name) for name in points.columns]
    skew_split = find_skewed_entities(points, amounts)
    request = WindowRequest([Days(days)], statistics={}, keep_points=True)
    window_facts = join_windows(
        skew_split.light(points), skew_split.light(amounts), request
    )
    day_no = F.floor(seconds_between("window_start", "fact_time") / SECONDS_PER_DAY)
    magnitudes = [_magnitude(k, days).alias(name) for name, k in cycles.items()]
    unskewed_result = (
        window_facts.withColumn("day_no", day_no).groupBy(*keys).agg(*magnitudes)
    )
    if not skew_split:
        return unskewed_result
    skewed_points = repartition_fixed_width(
        drop_incomplete_points(skew_split.heavy(points)).distinct(),
        "label_time",
        "entity",
    )
    return unskewed_result.unionByName(
        _daily_totals(skewed_points, skew_split.heavy(amounts), days)
        .groupBy(*keys)
        .agg(*magnitudes)
    )


def activity_amplitudes(
    facts: DataFrame, attributes: Sequence[str], end: datetime, hours: int
) -> DataFrame:
    """Compute the amplitude spectrum of each attribute's hourly fact count over the ``hours`` before ``end``.

    Returns one row per attribute and frequency index ``k`` up to ``hours // 2``, with ``period_hours`` and ``amplitude``.
    """
    start = end - timedelta(hours=hours)
    start_literal = timestamp_literal(start)
    hour_index = F.floor(seconds_between(start_literal, "fact_time") / SECONDS_PER_HOUR)
    activity = (
        filter_valid_facts(facts.filter(in_date_range(facts, start.date(), end.date())))
        .filter(
            F.col("attribute").isin(*attributes) & (F.col("fact_time") >= start_literal)
        )
        .select("attribute", hour_index.alias("bin"), F.lit(1).alias("amount"))
    )
    zero_rows = [(attribute, 0, 0) for attribute in attributes]
    default_bins = create_small_dataframe(
        facts.sparkSession, zero_rows, "attribute string, bin bigint, amount int"
    )
    series = fourier.series_from_bins(
        activity.unionByName(default_bins), ["attribute"], hours
    )
    period = F.try_divide(F.lit(float(hours)), "k")
    return (
        fourier.explode_samples(fourier.forward_transform(series), "k")
        .filter(F.col("k") <= hours // 2)
        .select(
            "attribute",
            "k",
            period.alias("period_hours"),
            F.hypot("re", "im").alias("amplitude"),
        )
    )


def _magnitude(cycles: int, days: int) -> Column:
    amount = F.col("amount")
    angle = F.col("day_no") * cycles % days * (math.tau / days)
    return F.zeroifnull(
        F.hypot(F.sum(amount * F.cos(angle)), F.sum(amount * F.sin(angle)))
    )


def _daily_totals(points: DataFrame, amounts: DataFrame, days: int) -> DataFrame:
    """Compute each label-aligned day's total as two running sums, one for each calendar day it overlaps."""
    day_no = F.col("day_no")
    bin_start = F.col("label_time") - F.make_dt_interval(days - day_no)
    boundary_probes = [
        named_struct(time=bin_start, way=F.lit(BACKWARDS), inclusive=day_no > 0),
        named_struct(
            time=bin_start + Days(1).interval(),
            way=F.lit(FORWARDS),
            inclusive=F.lit(False),
        ),
    ]
    point_days = points.withColumn(
        "day_no", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    totals = scan_days(
        point_days.select("*", explode_structs(boundary_probes)),
        amounts,
        {"amount": Sum("amount")},
    )
    return totals.unionByName(points, allowMissingColumns=True)
