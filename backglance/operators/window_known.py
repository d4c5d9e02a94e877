"""Point-in-time window summaries for skewed entities, with facts valid after ``known_at`` up to any ``known_until``.

A window is then no longer a contiguous range of facts, but each fact still applies to a range of label times. That
range is split at its coarsest binary boundary, as in an interval tree, so that each segment touches one end of its
*block* of ``2 ** level`` microseconds. A running summary from the block's other end then includes the fact for exactly
the labels in that segment. Each label probes its own block at every level in use, avoiding a label-to-fact join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import block_filter_pushdown
from backglance.functions.statistics import Mergeable
from backglance.functions.times import (
    MICROS_PER_DAY,
    ONE_MICROSECOND,
    epoch_days,
    interval_literal,
    epoch_micros,
)
from backglance.operators.skew import (
    repartition_for_tasks,
    salted_join,
    estimate_num_tasks,
)
from backglance.operators.summaries import (
    merge_preceding,
    summarise,
    select_statistic_inputs,
)
from backglance.operators.window_scan import BACKWARDS, FORWARDS
from backglance.plans.lookback import Lookback

# The largest blocks span 2 ** 39 microseconds, a little over six days, which keeps each block small enough for one
# task. The block size increases only if a window would otherwise span more than 2 ** 5 blocks.
BLOCK_BITS = 39
BLOCKS_PER_WINDOW_BITS = 5


def as_known_partial_summaries(
    points: DataFrame,
    facts: DataFrame,
    windows: Sequence[Lookback],
    statistics: Mapping[str, Mergeable],
    series_keys: Sequence[str],
    num_rows: int = 0,
) -> DataFrame:
    """Return partial summaries of the facts known at label time, to merge by distinct point, ``window_no`` and series.

    Each fact is replicated to every block it overlaps, so the facts (about ``num_rows``) are first repartitioned by
    day. Each day is pre-aggregated within its partition, and the running summaries merge the results.
    """
    if "known_until" not in facts.columns:
        facts = facts.withColumn("known_until", F.lit(None).cast("timestamp_ntz"))
    timestamped_facts = block_filter_pushdown(facts, "fact_time").dropna(
        subset=["fact_time", "known_at"]
    )
    inputs = select_statistic_inputs(
        timestamped_facts,
        [*series_keys, "fact_time", "known_at", "known_until"],
        statistics,
    )
    top_level = _top_level(windows)
    num_blocks = sum(
        (window.most_days * MICROS_PER_DAY >> top_level) + 2 for window in windows
    )
    inputs_with_day = inputs.withColumn("day", epoch_days("fact_time"))
    partitioned = repartition_for_tasks(
        inputs_with_day,
        estimate_num_tasks(facts, num_rows * num_blocks),
        "day",
        "entity",
    )
    segments = _split_into_blocks(_label_ranges(partitioned, windows), top_level)
    scan_keys = ["window_no", "level", "way", *series_keys]
    cells = summarise(
        segments, ["position", "block", "day", *scan_keys], statistics
    ).drop("day")

    expanded_points = salted_join(
        points, segments.select(*scan_keys).distinct(), ["entity"]
    )
    label_micros = epoch_micros("label_time")
    probes = expanded_points.select(
        "*",
        _block_index(label_micros).alias("block"),
        (F.col("way") * label_micros).alias("position"),
    )
    num_tasks = estimate_num_tasks(facts, num_rows * 2 * len(windows))
    return merge_preceding(
        cells, probes, ["block", *scan_keys], statistics, num_tasks
    ).drop("block", "level", "way")


def _label_ranges(inputs: DataFrame, windows: Sequence[Lookback]) -> DataFrame:
    """For each fact and window, add the label time range ``[opens, closes)`` the fact applies to, in microseconds."""
    label_ranges = F.array(*(window.reach(F.col("fact_time")) for window in windows))
    range_start = F.greatest(
        "since", F.greatest("fact_time", "known_at") + interval_literal(ONE_MICROSECOND)
    )
    range_end = F.least(
        "until", F.col("known_until") + interval_literal(ONE_MICROSECOND)
    )
    return (
        inputs.select("*", F.posexplode(label_ranges).alias("window_no", "reach"))
        .select("*", F.inline("reach"))
        .filter(range_start < range_end)
        .withColumns(
            {"opens": epoch_micros(range_start), "closes": epoch_micros(range_end)}
        )
    )


def _split_into_blocks(ranges: DataFrame, top_level: int) -> DataFrame:
    """Explode each range into one row per block it touches, with its scan direction (``way``) and ``position``."""
    range_start = F.col("opens")
    range_end = F.col("closes")
    highest_differing_bit = F.length(F.bin(range_start.bitwiseXOR(range_end))) - 1
    runs_to_block_end = F.col("block") < _block_index(range_end)
    block_start = F.call_function("shiftleft", "block", "level")
    return (
        ranges.withColumn("level", F.least(highest_differing_bit, F.lit(top_level)))
        .withColumn(
            "block",
            F.explode(F.sequence(_block_index(range_start), _block_index(range_end))),
        )
        .withColumn("way", F.when(runs_to_block_end, FORWARDS).otherwise(BACKWARDS))
        .withColumn(
            "position",
            F.when(
                runs_to_block_end, F.greatest(range_start, block_start) - 1
            ).otherwise(-range_end),
        )
        .withColumn("near", block_start)
    )


def _top_level(windows: Sequence[Lookback]) -> int:
    max_window_micros = max(window.most_days for window in windows) * MICROS_PER_DAY
    return max(BLOCK_BITS, max_window_micros.bit_length() - BLOCKS_PER_WINDOW_BITS)


def _block_index(micros: Column) -> Column:
    return F.call_function("shiftright", micros, "level")
