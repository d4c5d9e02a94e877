"""Compare an entity's recent values with those of its peer group, using point-in-time group membership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backglance.functions.statistics import Sum
from backglance.operators.latest import aggregate_as_of, point_events, timestamped_value
from backglance.operators.windows import WindowRequest, summarise_windows
from backglance.plans.lookback import Lookback
from backglance.sources.inputs import POINT_KEYS
from backglance.sources.storage import checkpoint

# The empty string is never a valid value, so it is a safe sentinel for "no group".
_NO_GROUP = ""
_SUMS = {"n": Sum("n"), "total": Sum("total")}


def peer_comparison(
    points: DataFrame,
    facts: DataFrame,
    measure: str,
    group_attribute: str,
    window: Lookback,
    tombstone: str | None,
) -> DataFrame:
    """Compute ``group``, ``own_mean``, ``peer_count``, ``peer_mean`` and ``excess`` for each distinct point.

    An entity's group at a given time is its latest prior value of ``group_attribute``, unless that value is the
    tombstone. Peer values are the ``measure`` values in the window that other entities, labelled or not, recorded
    while they belonged to the point's group. ``excess`` is ``own_mean`` minus ``peer_mean``.

    Points are never joined to individual peers. Each group is aggregated as if it were one high-volume entity, and
    the point's own contribution is then subtracted.
    """
    timeline = checkpoint(
        _with_groups(points, facts, measure, group_attribute, tombstone)
    )
    points_with_group = timeline.filter("is_point").select(
        "entity", F.col("time").alias("label_time"), "group"
    )
    measurements = timeline.filter("n > 0").withColumnsRenamed(
        {"time": "fact_time", "group": "fact_group"}
    )

    def aggregate_own_values(summaries: DataFrame) -> DataFrame:
        is_same_group = F.col("fact_group") == F.col("group")
        in_group_sums = (
            F.sum(F.when(is_same_group, F.col(name)).otherwise(0)).alias(
                f"inside_{name}"
            )
            for name in _SUMS
        )
        return summaries.groupBy(*POINT_KEYS, "group").agg(
            (F.sum("total") / F.sum("n")).alias("own_mean"), *in_group_sums
        )

    def rekey_by_group(df: DataFrame, group_column: str) -> DataFrame:
        return (
            df.filter(F.col(group_column) != _NO_GROUP)
            .drop("entity")
            .withColumnRenamed(group_column, "entity")
        )

    own_request = WindowRequest([window], _SUMS, by=["fact_group"], keep_points=True)
    own_stats = summarise_windows(
        points_with_group, measurements, own_request, per_point=aggregate_own_values
    )
    group_inputs = rekey_by_group(points_with_group, "group"), rekey_by_group(
        measurements, "fact_group"
    )
    group_stats = summarise_windows(
        *group_inputs, WindowRequest([window], _SUMS)
    ).withColumnRenamed("entity", "group")

    peer_count = F.zeroifnull(F.col("n") - F.col("inside_n"))
    peer_mean = F.try_divide(F.col("total") - F.col("inside_total"), peer_count)
    return own_stats.join(group_stats, ["group", "label_time"], "left").select(
        *POINT_KEYS,
        F.nullif("group", F.lit(_NO_GROUP)).alias("group"),
        "own_mean",
        peer_count.alias("peer_count"),
        peer_mean.alias("peer_mean"),
        (F.col("own_mean") - peer_mean).alias("excess"),
    )


def _with_groups(
    points: DataFrame,
    facts: DataFrame,
    measure: str,
    group_attribute: str,
    tombstone: str | None,
) -> DataFrame:
    """Return ``is_point``, ``n``, ``total`` and the as-of ``group`` per entity and time with a point or measurement."""
    attribute = F.col("attribute")
    history = facts.filter(attribute.isin(measure, group_attribute)).select(
        "entity",
        F.col("fact_time").alias("time"),
        timestamped_value(F.when(attribute == group_attribute, F.col("value"))).alias(
            "joined"
        ),
        F.when(attribute == measure, F.col("value_num")).alias("amount"),
    )
    events = history.unionByName(point_events(points), allowMissingColumns=True)
    aggregations = {
        "is_point": F.bool_or("is_point"),
        "n": F.count("amount"),
        "total": F.sum("amount"),
    }
    timeline = aggregate_as_of(
        events, ["joined"], aggregations, F.col("is_point") | (F.col("n") > 0)
    )
    group = F.coalesce(F.nullif("joined.value", F.lit(tombstone)), F.lit(_NO_GROUP))
    return timeline.withColumn("group", group).drop("joined")
