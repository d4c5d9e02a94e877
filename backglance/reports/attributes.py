"""Sketch-based profiling of the attributes in a fact log.

Each scan task emits one fixed-size sketch per attribute. Sketches are merged in two stages, which spreads the work
for a frequent attribute across many tasks.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backglance.functions.statistics import Count, DistinctSketch, QuantileSketch
from backglance.operators.skew import NUM_SALTS, broadcast_if_small
from backglance.operators.summaries import merge, summarise, select_statistic_inputs
from backglance.sources.inputs import filter_valid_facts
from backglance.sources.storage import checkpoint

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# This sketch size keeps the rank error below 0.05%.
QUANTILE_SKETCH_SIZE = 8000

_PROFILE = {
    "n_values": Count("value"),
    "n_numbers": Count("value_num"),
    "distinct_entities": DistinctSketch("entity"),
    "distinct_values": DistinctSketch("value"),
    "numbers": QuantileSketch("value_num", QUANTILE_SKETCH_SIZE),
}


def profile_attributes(facts: DataFrame) -> DataFrame:
    """Profile each attribute with exact non-null and numeric counts, and approximate distinct counts and quantiles."""
    partials = summarise(
        select_statistic_inputs(_salted_values(facts), ["attribute", "salt"], _PROFILE),
        ["attribute", "salt"],
        _PROFILE,
    )
    estimates = {
        name: F.hll_sketch_estimate(name)
        for name in ("distinct_entities", "distinct_values")
    }
    for name, quantile in QUANTILES.items():
        estimates[name] = F.when(
            F.col("n_numbers") > 0,
            F.kll_sketch_get_quantile_double("numbers", F.lit(quantile)),
        )
    return (
        merge(partials, ["attribute"], _PROFILE).withColumns(estimates).drop("numbers")
    )


def frequent_values(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Return values making up at least ``share`` of their attribute's ``n_values``, with exact counts in ``estimate``.

    Any such value also reaches that share in at least one salt bucket. The first pass finds candidates with a
    frequent-items sketch over hashes, to avoid shuffling long strings. The second pass counts only those candidates.
    """
    # Tracking 40 / share items bounds the sketch's count error to a tenth of the share.
    top_k = F.call_function(
        "approx_top_k",
        "code",
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(40 / share)),
    )
    values = _salted_values(facts).withColumn("code", F.xxhash64("attribute", "value"))
    partials = checkpoint(
        values.groupBy("attribute", "salt").agg(
            F.count("*").alias("n"), top_k.alias("leaders")
        )
    )
    top_items = partials.select("n", F.inline("leaders").alias("code", "seen"))
    candidates = (
        top_items.filter(F.col("seen") >= 0.75 * share * F.col("n"))
        .select("code")
        .distinct()
    )
    broadcast_df = broadcast_if_small(candidates)
    counts = (
        values.join(
            candidates if broadcast_df is None else broadcast_df, "code", "semi"
        )
        .groupBy("attribute", "value")
        .count()
    )
    with_totals = counts.join(
        partials.groupBy("attribute").agg(F.sum("n").alias("n_values")), "attribute"
    )
    frequent = with_totals.filter(F.col("count") / F.col("n_values") >= share)
    return frequent.select(
        "attribute", "value", "n_values", F.col("count").alias("estimate")
    )


def _salted_values(facts: DataFrame) -> DataFrame:
    """Salt non-null fact values by partition ID. Each task has one ``salt``, so no extra sketches are shuffled."""
    values = (
        filter_valid_facts(facts)
        .dropna(subset="value")
        .select("entity", "attribute", "value", "value_num")
    )
    return values.withColumn("salt", F.spark_partition_id() % NUM_SALTS)
