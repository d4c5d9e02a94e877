"""Join labels to the facts in their windows, and prune a fact log to the rows relevant to a set of labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import block_filter_pushdown, quote_identifier
from backglance.functions.times import epoch_days
from backglance.operators.skew import (
    broadcast_if_small,
    find_skewed_entities,
    repartition_fixed_width,
)
from backglance.operators.windows import (
    WindowRequest,
    in_span,
    join_windows,
    drop_incomplete_points,
    validate_inputs,
)
from backglance.plans.lookback import Lookback
from backglance.sources.inputs import POINT_KEYS, TIME_TEXT


def window_facts(points: DataFrame, facts: DataFrame, window: Lookback) -> DataFrame:
    """Left join each distinct point to the facts in its window; unmatched points get one row with null fact columns."""
    points, facts = validate_inputs(
        points, facts.filter(in_span(points, facts, [window])).drop(TIME_TEXT)
    )
    columns = [
        quote_identifier(name) for name in dict.fromkeys(points.columns + facts.columns)
    ]
    skewed_keys = find_skewed_entities(points, facts)
    request = WindowRequest([window], statistics={}, keep_points=True)
    non_skewed_pairs = join_windows(
        skewed_keys.light(points), skewed_keys.light(facts), request
    ).select(*columns)
    if not skewed_keys:
        return non_skewed_pairs
    return non_skewed_pairs.union(
        _join_by_day(
            skewed_keys.heavy(points), skewed_keys.heavy(facts), window
        ).select(*columns)
    )


def prune_facts_to_windows(
    points: DataFrame, facts: DataFrame, windows: Sequence[Lookback]
) -> DataFrame:
    """Filter facts to the time range spanned by their entity's windows.

    This avoids shuffling a long history for a few labels that are far apart in time. If there are too many labelled
    entities to broadcast a range for each, the overall range of all windows is used instead.
    """
    earliest_start = F.array_min(
        F.array("label_time", *(window.start("label_time") for window in windows))
    )
    bounds = F.min(earliest_start).alias("after"), F.max("label_time").alias("before")
    entity_ranges = broadcast_if_small(
        points.groupBy(F.xxhash64("entity").alias("code")).agg(*bounds)
    )
    if entity_ranges is None:
        return facts.filter(in_span(points, facts, windows))
    fact_time = F.col("fact_time")
    join_condition = [
        F.xxhash64("entity") == F.col("code"),
        fact_time > F.col("after"),
        fact_time < F.col("before"),
    ]
    return block_filter_pushdown(facts, "fact_time").join(
        entity_ranges, join_condition, "semi"
    )


def affected_label_months(facts: DataFrame, windows: Sequence[Lookback]) -> DataFrame:
    """For each entity, return a ``label_time`` in every month whose label windows could contain one of its facts."""
    return _explode_months(facts, "fact_time", 0, _max_window_months(windows)).toDF(
        "entity", "label_time"
    )


def window_months(points: DataFrame, windows: Sequence[Lookback]) -> DataFrame:
    """For each entity, return a ``fact_time`` in every month that overlaps a window of one of its points."""
    return _explode_months(points, "label_time", -_max_window_months(windows), 0).toDF(
        "entity", "fact_time"
    )


def _max_window_months(windows: Sequence[Lookback]) -> int:
    return max((window.most_months for window in windows), default=0)


def _explode_months(
    df: DataFrame, time_column: str, start_offset: int, end_offset: int
) -> DataFrame:
    months = (
        df.select("entity", F.trunc(F.to_date(time_column), "month").alias("month"))
        .dropna()
        .distinct()
    )
    with_offsets = months.withColumn(
        "shift", F.explode(F.sequence(F.lit(start_offset), F.lit(end_offset)))
    )
    return with_offsets.select("entity", F.add_months("month", "shift"))


def _join_by_day(points: DataFrame, facts: DataFrame, window: Lookback) -> DataFrame:
    """Join on entity and day, which spreads an entity across tasks and pairs each label only with nearby facts."""
    points = repartition_fixed_width(
        drop_incomplete_points(points).distinct(), "label_time", "entity"
    )
    start = window.start("label_time")
    end = F.col("label_time")
    join_keys = ["entity", "fact_day"]
    point_days = points.withColumn(
        "fact_day", F.explode(F.sequence(epoch_days(start), epoch_days(end)))
    )
    facts_with_day = block_filter_pushdown(facts, "fact_time").withColumn(
        "fact_day", epoch_days("fact_time")
    )
    pairs = point_days.join(facts_with_day.hint("merge"), join_keys).filter(
        (F.col("fact_time") > start) & (F.col("fact_time") < end)
    )

    daily_ranges = facts_with_day.groupBy(*join_keys).agg(
        F.min("fact_time").alias("earliest"), F.max("fact_time").alias("latest")
    )
    matched_points = point_days.join(daily_ranges, join_keys).filter(
        (F.col("latest") > start) & (F.col("earliest") < end)
    )
    unmatched_points = points.join(
        matched_points.select(*POINT_KEYS).distinct(), POINT_KEYS, "anti"
    )
    return pairs.unionByName(unmatched_points, allowMissingColumns=True)
