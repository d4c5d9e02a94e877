"""Operators that treat an attribute as a step function: each value is valid until the next fact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backglance.functions.aggregates import Aggregate, Catalog, Formula
from backglance.functions.columns import cumulative_window
from backglance.functions.statistics import Sum
from backglance.functions.times import (
    ONE_MICROSECOND,
    interval_literal,
    month_number,
    seconds_between,
)
from backglance.operators.latest import aggregate_as_of, timestamped_value
from backglance.operators.matrix import point_features
from backglance.plans.features import Feature, FeaturePlan
from backglance.plans.lookback import Lookback
from backglance.sources.inputs import SERIES_KEYS, filter_valid_facts
from backglance.sources.storage import checkpoint

_TIME_WEIGHTED_CATALOG = Catalog(
    Aggregate(
        "twmean", Formula([Sum("value_num * seconds"), Sum("seconds")], F.try_divide)
    ),
    Aggregate("held_seconds", Formula([Sum("seconds")], empty=0)),
)


def time_weighted_means(
    points: DataFrame, facts: DataFrame, attribute: str, windows: Sequence[Lookback]
) -> DataFrame:
    """Compute ``<attribute>_twmean_<window>`` and ``<attribute>_held_seconds_<window>`` for each distinct point.

    Each value is weighted by how long it was valid within the window, so irregular reporting does not bias the mean.
    The last value before the window is carried forward. If values share a timestamp, only the maximum is used.

    The timeline is split at every reading and window boundary. Each segment is then entirely inside or outside any
    window, so the segments can be aggregated like ordinary facts.
    """
    attribute_facts = facts.filter(F.col("attribute") == attribute)
    readings = attribute_facts.select(
        "entity",
        F.col("fact_time").alias("time"),
        timestamped_value(F.col("value_num")).alias("level"),
    )
    window_bounds = F.explode(
        F.array("label_time", *(window.start("label_time") for window in windows))
    ).alias("time")
    breakpoints = readings.unionByName(
        points.select("entity", window_bounds), allowMissingColumns=True
    )
    segment_ends = aggregate_as_of(
        breakpoints.withColumn("cut", F.col("time")), ["level", "cut"], {}, F.lit(True)
    ).dropna(subset="level")
    segments = segment_ends.select(
        "entity",
        F.lit(attribute).alias("attribute"),
        F.col("level.value").alias("value_num"),
        seconds_between("cut", "time").alias("seconds"),
        (F.col("time") - interval_literal(ONE_MICROSECOND)).alias("fact_time"),
    )
    plan = FeaturePlan.grid(
        [Feature(attribute)],
        _TIME_WEIGHTED_CATALOG,
        windows,
        catalog=_TIME_WEIGHTED_CATALOG,
    )
    return point_features(points, checkpoint(segments), plan)


def history_intervals(facts: DataFrame, tombstone: str | None) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which an entity's attribute had the same ``value``.

    Each row has ``valid_from``, ``valid_to`` and ``n_readings``. If values share a timestamp, the lexicographic
    maximum is used. The last interval is open-ended, and a tombstone closes an interval and leaves a gap.

    Intervals are built per month, and only the first and last of each month are merged in a second pass, so a
    skewed entity's full history is never sorted in a single task.
    """
    by_timestamp = (
        filter_valid_facts(facts)
        .dropna(subset="value")
        .groupBy(F.col("fact_time").alias("valid_from"), *SERIES_KEYS)
    )
    readings = by_timestamp.agg(
        F.max("value").alias("value"), F.lit(1).alias("n_readings")
    )
    initial_columns = {
        "valid_to": F.lit(None).cast("timestamp_ntz"),
        "month": month_number("valid_from"),
    }
    month_keys = [*SERIES_KEYS, "month"]
    monthly_intervals = _merge_adjacent_intervals(
        readings.withColumns(initial_columns), month_keys
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*month_keys).orderBy("valid_from")) == 1
    )
    # A month's interior intervals are final. They stay in their own group, where nothing is merged.
    regrouped = monthly_intervals.withColumn(
        "month", F.when(~is_first & F.isnotnull("valid_to"), F.col("month"))
    )
    intervals = _merge_adjacent_intervals(regrouped, month_keys).filter(
        ~F.col("value").eqNullSafe(tombstone)
    )
    return intervals.select(
        *SERIES_KEYS, "value", "valid_from", "valid_to", "n_readings"
    )


def _merge_adjacent_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Close each open interval at the start of the next in its group, merging the two if their values are equal."""
    window_spec = Window.partitionBy(*keys).orderBy("valid_from")
    continues_previous = (
        F.lag(F.when(F.isnull("valid_to"), F.col("value")))
        .over(window_spec)
        .eqNullSafe(F.col("value"))
    )
    closed = intervals.withColumns(
        {
            "is_new": ~continues_previous,
            "end": F.coalesce("valid_to", F.lead("valid_from").over(window_spec)),
        }
    )
    numbered = closed.withColumn(
        "spell", F.count_if("is_new").over(cumulative_window(keys, "valid_from"))
    )
    return numbered.groupBy(*keys, "spell", "value").agg(
        F.max_by("end", "valid_from").alias("valid_to"),
        F.min("valid_from").alias("valid_from"),
        F.sum("n_readings").alias("n_readings"),
    )
