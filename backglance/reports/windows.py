"""Reports on the labels' lookback windows across all attributes. No feature plan is required."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backglance.functions.aggregates import NUMERIC_MAX, NUMERIC_MIN, VALUE_COUNT
from backglance.functions.statistics import Count
from backglance.operators.windows import WindowRequest, summarise_windows
from backglance.plans.lookback import Lookback, Months
from backglance.sources.inputs import POINT_KEYS, filter_valid_facts, label_points

SCREENING_STATISTICS = {"count": VALUE_COUNT, "min": NUMERIC_MIN, "max": NUMERIC_MAX}


def coverage(points: DataFrame, facts: DataFrame, months: Sequence[int]) -> DataFrame:
    """Count the values, and the points with at least one value, per attribute and window length."""
    n_points = F.lit(label_points(points).count()).cast("bigint")
    request = WindowRequest(
        [Months(length) for length in months], {"n": VALUE_COUNT}, by=["attribute"]
    )
    counts = summarise_windows(points.select(*POINT_KEYS), facts, request)
    totals = counts.groupBy("attribute", "window_no").agg(
        F.count_if(F.col("n") > 0).alias("n_covered"),
        F.sum("n").alias("total_values"),
        F.max("n").alias("max_values"),
    )
    grid_totals = (
        _attribute_window_grid(facts, months)
        .join(totals, ["attribute", "window_no"], "left")
        .fillna(0)
    )
    return grid_totals.select(
        "attribute",
        "months",
        n_points.alias("n_points"),
        "n_covered",
        "total_values",
        "max_values",
        F.try_divide("n_covered", n_points).alias("coverage"),
    )


def outcome_correlations(
    outcomes: DataFrame, facts: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Return the Pearson correlation of the binary ``outcome`` with the count, min and max per attribute and window.

    Only non-empty windows are materialised. Empty windows have a count of 0 and are added to the moments as one group.
    """
    points = outcomes.dropna(subset="outcome").select(*POINT_KEYS, "outcome")
    n_points, total_positives = points.agg(
        F.count("*"), F.count_if(F.col("outcome") == 1)
    ).first()
    grid = _attribute_window_grid(facts, months).withColumn(
        "agg", F.explode(F.lit(list(SCREENING_STATISTICS)))
    )
    moments = grid.join(
        _non_empty_window_moments(points, facts, months),
        ["attribute", "window_no", "agg"],
        "left",
    ).fillna(0)

    n_observed, observed_positives, mean = map(F.col, ("seen", "seen_bad", "mean"))
    is_count = F.col("agg") == "count"
    n = F.when(is_count, n_points).otherwise(n_observed)
    positives = F.when(is_count, total_positives).otherwise(observed_positives)
    sxx = F.col("sxx") + mean * mean * n_observed * F.try_divide(n - n_observed, n)
    sxy = F.col("sxy") + mean * (
        observed_positives - n_observed * F.try_divide(positives, n)
    )
    syy = positives * F.try_divide(n - positives, n)
    correlation = F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))
    return moments.select(
        "attribute", "agg", "months", n.alias("n"), correlation.alias("correlation")
    )


def top_entities_by_pairs(
    points: DataFrame, facts: DataFrame, window: Lookback, top: int
) -> DataFrame:
    """Return the ``top`` labelled entities by ``n_pairs``, the total fact count across their points' windows."""
    facts_with_attribute = facts.dropna(subset="attribute")
    window_counts = summarise_windows(
        points.select(*POINT_KEYS),
        facts_with_attribute,
        WindowRequest([window], {"n": Count("fact_time")}),
    )
    count_cols = ["n_points", "n_facts", "n_pairs"]
    one = F.lit(1)
    zero = F.lit(0)
    counts = (
        label_points(points)
        .select("entity", one, zero, zero)
        .toDF("entity", *count_cols)
        .union(filter_valid_facts(facts).select("entity", zero, one, zero))
        .union(window_counts.select("entity", zero, zero, "n"))
    )
    totals = counts.groupBy("entity").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    order = F.desc("n_pairs"), "entity"
    top_entities = totals.filter(F.col("n_points") > 0).orderBy(*order).limit(top)
    return top_entities.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def _non_empty_window_moments(
    points: DataFrame, facts: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Compute moments of each screened feature ``x`` and the outcome, over non-empty windows with non-null ``x``."""
    request = WindowRequest(
        [Months(length) for length in months], SCREENING_STATISTICS, by=["attribute"]
    )
    summaries = summarise_windows(points, facts, request)
    features = summaries.unpivot(
        ["attribute", "window_no", "outcome"], list(SCREENING_STATISTICS), "agg", "x"
    )
    n_observed = F.count("*")
    return (
        features.filter(F.isnotnull("x"))
        .groupBy("attribute", "window_no", "agg")
        .agg(
            n_observed.alias("seen"),
            F.sum("outcome").alias("seen_bad"),
            F.avg("x").alias("mean"),
            F.when(F.min("x") < F.max("x"), F.var_pop("x") * n_observed)
            .otherwise(0)
            .alias("sxx"),
            (F.covar_pop("x", "outcome") * n_observed).alias("sxy"),
        )
    )


def _attribute_window_grid(facts: DataFrame, months: Sequence[int]) -> DataFrame:
    lengths = F.posexplode(F.lit(list(months))).alias("window_no", "months")
    return (
        filter_valid_facts(facts)
        .select("attribute")
        .distinct()
        .select("attribute", lengths)
    )
