"""Features in sparse long format, for high-cardinality attributes or categories that cannot be pivoted to columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backglance.functions.aggregates import (
    NUMERIC_MAX,
    LATEST_TEXT,
    NUMERIC_MIN,
    NUMERIC_COUNT,
    NUMERIC_SUM,
    VALUE_COUNT,
)
from backglance.operators.windows import WindowRequest, summarise_windows
from backglance.plans.lookback import Lookback, Months
from backglance.sources.inputs import POINT_KEYS


def attribute_features(
    points: DataFrame, facts: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Compute counts, sum, min, max and latest text for each point, attribute and window length that has a value."""
    numeric_stats = {
        "n_values": VALUE_COUNT,
        "n_numbers": NUMERIC_COUNT,
        "value_sum": NUMERIC_SUM,
        "value_min": NUMERIC_MIN,
        "value_max": NUMERIC_MAX,
    }
    request = WindowRequest(
        [Months(length) for length in months],
        numeric_stats | {"latest": LATEST_TEXT},
        by=["attribute"],
    )
    summaries = summarise_windows(
        points.select(*POINT_KEYS), facts.dropna(subset="value"), request
    )
    window_length = F.get(F.lit(list(months)), "window_no").alias("months")
    return summaries.select(
        *POINT_KEYS,
        "attribute",
        window_length,
        *numeric_stats,
        F.col("latest.value").alias("last_text")
    )


def category_counts(points: DataFrame, facts: DataFrame, window: Lookback) -> DataFrame:
    """Return one row per point and distinct value in its window, with the value's count ``n`` and its ``share``."""

    def add_shares(counts: DataFrame) -> DataFrame:
        share = F.col("n") / F.sum("n").over(Window.partitionBy(*POINT_KEYS))
        return counts.select(*POINT_KEYS, "category", "n", share.alias("share"))

    categorised = facts.withColumn("category", F.col("value"))
    request = WindowRequest([window], {"n": VALUE_COUNT}, by=["category"])
    return summarise_windows(
        points.select(*POINT_KEYS), categorised, request, per_point=add_shares
    )
