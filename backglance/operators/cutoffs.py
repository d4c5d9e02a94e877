"""Compute features for all entities at shared cutoff times."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.times import EPOCH, ONE_MICROSECOND, timestamp_literal
from backglance.operators.layout import Layout
from backglance.operators.matrix import point_features
from backglance.operators.summaries import merge, summarise, select_statistic_inputs
from backglance.plans.features import FeaturePlan
from backglance.plans.lookback import Lookback
from backglance.sources.inputs import POINT_KEYS, filter_valid_facts
from backglance.sources.storage import create_small_dataframe

# Limit on cutoffs times windows that keeps the broadcast segment lookup table under 150,000 narrow rows.
MAX_FIXED_WINDOWS = 192


def features_at(
    cutoffs: Iterable[datetime], facts: DataFrame, plan: FeaturePlan
) -> DataFrame:
    """Return ``entity``, ``label_time`` and the plan's features at each cutoff, for every entity with an earlier fact.

    All window bounds are known up front and split time into a few segments. Facts are pre-aggregated per segment
    on the map side, so only summaries are shuffled and a skewed entity costs no more than its share of the scan.
    Flips, rank slopes and large numbers of cutoffs fall back to ``point_features``.
    """
    cutoffs, layout = sorted(set(cutoffs)), Layout(plan)
    entities = (
        filter_valid_facts(facts)
        .groupBy("entity")
        .agg(F.min("fact_time").alias("first_seen"))
    )
    if (
        not layout.is_mergeable
        or not 0 < len(cutoffs) * len(layout.windows) <= MAX_FIXED_WINDOWS
    ):
        points = entities.withColumn(
            "label_time", F.explode(F.array(*map(timestamp_literal, cutoffs)))
        )
        return point_features(
            points.filter(F.col("first_seen") < F.col("label_time")).select(
                *POINT_KEYS
            ),
            facts,
            plan,
        )

    segment_ends = sorted(
        {
            *cutoffs,
            *(
                window.first_instant(cutoff)
                for cutoff in cutoffs
                for window in layout.windows
            ),
        }
    )
    first_seen_markers = entities.select(
        "entity", _segment_index(F.col("first_seen"), segment_ends)
    )
    segment_summaries = _summarise_segments(facts, segment_ends, layout).unionByName(
        first_seen_markers, allowMissingColumns=True
    )

    schema = "stretch int, label_time timestamp_ntz, window_no int"
    segment_lookup = F.broadcast(
        create_small_dataframe(
            facts.sparkSession,
            _map_segments_to_cutoffs(segment_ends, cutoffs, layout.windows),
            schema,
        )
    )
    is_marker = F.isnull("source") & F.isnull("window_no")
    partial_summaries = (
        segment_summaries.repartition("entity")
        .join(segment_lookup, "stretch")
        .filter(layout.is_read(F.col("window_no")) | is_marker)
    )
    summaries = merge(
        partial_summaries, [*POINT_KEYS, "window_no", "source"], layout.statistics
    )
    return layout.to_columns(layout.gather(summaries, POINT_KEYS), POINT_KEYS)


def _segment_index(time: Column, segment_ends: Sequence[datetime]) -> Column:
    """Return the index of the first segment that ends after ``time``, aliased as ``stretch``."""
    return F.coalesce(
        *(
            F.when(time < timestamp_literal(end), index)
            for index, end in enumerate(segment_ends)
        )
    ).alias("stretch")


def _summarise_segments(
    facts: DataFrame, segment_ends: Sequence[datetime], layout: Layout
) -> DataFrame:
    time = F.col("fact_time")
    facts_in_range = filter_valid_facts(layout.source_facts(facts)).filter(
        (time >= timestamp_literal(segment_ends[0]))
        & (time < timestamp_literal(segment_ends[-1]))
    )
    inputs = select_statistic_inputs(
        facts_in_range,
        ["entity", "source", time, _segment_index(time, segment_ends)],
        layout.statistics,
    )
    segment_end_micros = F.get(
        F.lit([(end - EPOCH) // ONE_MICROSECOND for end in segment_ends]), "stretch"
    )
    return summarise(
        inputs.withColumn("near", segment_end_micros),
        ["entity", "source", "stretch"],
        layout.statistics,
    )


def _map_segments_to_cutoffs(
    segment_ends: Sequence[datetime],
    cutoffs: Sequence[datetime],
    windows: Sequence[Lookback],
) -> list[tuple]:
    """Map each segment to every cutoff at or after its end, with one row per window that contains the segment.

    An extra row with a null window retains the entities first seen in that segment.
    """
    return [
        (segment, cutoff, window_no)
        for segment, end in enumerate(segment_ends)
        for cutoff in cutoffs
        if end <= cutoff
        for window_no in [
            None,
            *(
                index
                for index, window in enumerate(windows)
                if window.first_instant(cutoff) < end
            ),
        ]
    ]
