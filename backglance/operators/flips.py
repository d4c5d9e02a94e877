"""Count flips: value changes between consecutive facts of a series, ordered by time and then by string value.

Long series are split into time *segments*. Each stores ``n_values``, its internal ``flips``, and its timestamped
``opening`` and ``closing`` values, which is enough to count the flips at the boundaries when segments are merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backglance.functions.columns import block_filter_pushdown, named_struct
from backglance.operators.skew import repartition_for_tasks


def mark_changes(
    facts: DataFrame, series_keys: Sequence[str], n_tasks: int = 1
) -> DataFrame:
    """Add ``changes`` (1 if the value differs from the previous one) and ``changed_from`` (that previous value's time).

    Each entity is sorted in one task, so use this only for non-skewed entities. The window join reuses the partitioning.
    """
    is_skipped = F.isnull("value") | F.isnull("fact_time")
    window_spec = Window.partitionBy(*series_keys, is_skipped).orderBy(
        "fact_time", "value"
    )
    has_changed = F.col("value") != F.col("previous_value")
    return (
        repartition_for_tasks(facts, n_tasks, "entity")
        .withColumns(
            {
                "previous_value": F.lag("value").over(window_spec),
                "previous_time": F.lag("fact_time").over(window_spec),
            }
        )
        .withColumns(
            {
                "changes": has_changed.cast("bigint"),
                "changed_from": F.when(has_changed, F.col("previous_time")),
            }
        )
    )


def mark_changes_by_day(facts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Mark changes like ``mark_changes`` for series of any length, appending the markers as rows with a null value.

    Each sort is bounded by the distinct timestamps in one day or the days in one series.
    """
    timestamp_segments = _aggregate_by_timestamp(facts, series_keys)
    within_days = _mark_boundary_flips(
        timestamp_segments, [*series_keys, "day"]
    ).withColumn("changes", F.col("flips") + F.col("entered"))
    daily_segments = _aggregate_segments(
        timestamp_segments, [*series_keys, "day"], flips=F.lit(0)
    )
    across_days = _mark_boundary_flips(daily_segments, series_keys).withColumn(
        "changes", F.col("entered")
    )
    change_markers = (
        within_days.unionByName(across_days)
        .filter(F.col("changes") > 0)
        .select(
            *series_keys,
            F.col("opening.time").alias("fact_time"),
            "changes",
            "changed_from"
        )
    )
    return facts.unionByName(change_markers, allowMissingColumns=True)


def build_daily_segments(facts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Build one segment per series and ``day``."""
    return merge_segments(
        _aggregate_by_timestamp(facts, series_keys), [*series_keys, "day"]
    )


def merge_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's segments into one, including the flips at segment boundaries."""
    return _aggregate_segments(
        _mark_boundary_flips(segments, keys),
        keys,
        flips=F.col("flips") + F.col("entered"),
    )


def _aggregate_by_timestamp(facts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Build one segment per series and timestamp.

    Facts that share a timestamp are ordered by string value, so each distinct value after the first is a flip.
    """
    time = F.col("fact_time")
    return (
        block_filter_pushdown(facts, "fact_time")
        .dropna(subset=["value", "fact_time"])
        .groupBy(time, *series_keys)
        .agg(
            F.to_date(time).alias("day"),
            F.count("*").alias("n_values"),
            (F.count_distinct("value") - 1).alias("flips"),
            named_struct(time=time, value=F.min("value")).alias("opening"),
            named_struct(time=time, value=F.max("value")).alias("closing"),
        )
        .drop("fact_time")
    )


def _mark_boundary_flips(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag segments whose opening value differs from the previous segment's closing value.

    For these segments, ``entered`` is 1 and ``changed_from`` is the previous closing time.
    """
    previous_closing = F.lag("closing").over(
        Window.partitionBy(*keys).orderBy("opening.time")
    )
    has_changed = F.col("previous.value") != F.col("opening.value")
    boundary_columns = {
        "entered": F.when(has_changed, 1).otherwise(0),
        "changed_from": F.when(has_changed, F.col("previous.time")),
    }
    return (
        segments.withColumn("previous", previous_closing)
        .withColumns(boundary_columns)
        .drop("previous")
    )


def _aggregate_segments(
    segments: DataFrame, keys: Sequence[str], flips: Column
) -> DataFrame:
    return segments.groupBy(*keys).agg(
        F.sum("n_values").alias("n_values"),
        F.sum(flips).alias("flips"),
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
    )
