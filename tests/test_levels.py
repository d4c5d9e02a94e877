"""Tests for validity intervals, time-weighted means, peer comparisons and Student's t on hand-checkable data."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from backglance import Days
from backglance.functions.student import critical_value, two_sided_p_value
from backglance.operators import skew
from backglance.operators.levels import history_intervals, time_weighted_means
from backglance.operators.peers import peer_comparison
from backglance.operators.refit import clipped_statistics
from backglance.operators.series import rank_regression, slope_significance
from backglance.sources.storage import create_small_dataframe
from tests.support import (
    assert_same_rows,
    create_facts_df,
    create_labels_df,
    collect_rows,
)

SECONDS_PER_DAY = 86_400


def make_timestamp(month, day=1):
    return datetime(2024, month, day)


def create_fact_log_df(spark, *rows):
    return create_facts_df(spark, [(*row[:3], str(row[3])) for row in rows])


def test_history_intervals_span_months_and_leave_gap_after_tombstone(spark):
    readings = [
        ("a", 1, 5),
        ("a", 1, 5),
        ("a", 2, 1),
        (None, 2, 9),
        ("a", 3, 2),
        ("NA", 3, 3),
        ("a", 3, 4),
    ]
    readings += [("7", 3, 5), ("007", 3, 5), ("007", 3, 6), ("a", 3, 7), ("a", 9, 1)]
    facts = create_fact_log_df(
        spark,
        *(
            ("e", "x", value, make_timestamp(month, day))
            for value, month, day in readings
        ),
    )
    assert collect_rows(
        history_intervals(facts, "NA").drop("entity", "attribute").orderBy("valid_from")
    ) == [
        ("a", make_timestamp(1, 5), make_timestamp(3, 3), 3),
        ("a", make_timestamp(3, 4), make_timestamp(3, 5), 1),
        ("7", make_timestamp(3, 5), make_timestamp(3, 6), 1),
        ("007", make_timestamp(3, 6), make_timestamp(3, 7), 1),
        ("a", make_timestamp(3, 7), None, 2),
    ]


def test_time_weighted_mean_weights_values_by_duration(spark):
    readings = [
        ("1e15", datetime(1970, 1, 1)),
        ("10", make_timestamp(1)),
        ("NA", make_timestamp(3, 3)),
        ("5", make_timestamp(3, 7)),
        ("20", make_timestamp(3, 7)),
    ]
    facts = create_fact_log_df(
        spark,
        *(("e", "x", *row) for row in [*readings, ("99", make_timestamp(3, 11))]),
        ("new", "x", "3", make_timestamp(3, 10)),
    )
    labels = create_labels_df(
        spark,
        [(entity, str(make_timestamp(3, 11))) for entity in ("e", "e", "new", "none")],
    ).drop("rawtime")
    expected = [
        ("e", 14.0, 10 * SECONDS_PER_DAY),
        ("new", 3.0, SECONDS_PER_DAY),
        ("none", None, 0),
    ]
    assert_same_rows(
        collect_rows(
            time_weighted_means(labels, facts, "x", [Days(10)]).drop("label_time")
        ),
        expected,
    )


@pytest.mark.usefixtures("either_plan")
def test_peer_comparison_uses_group_membership_at_event_time(spark):
    plan_events = [
        ("me", "gold", 1),
        ("mover", "gold", 1),
        ("mover", "free", 5),
        ("gone", "gold", 1),
        ("gone", "NA", 2),
    ]
    spend_events = [
        ("me", "7", 1),
        ("me", "1", 3),
        ("mover", "10", 5),
        ("mover", "20", 5),
    ]
    spend_events += [("mover", "99", 6), ("gone", "8", 3)]
    rows = [
        (e, attribute, v, make_timestamp(3, day))
        for attribute, events in (("plan", plan_events), ("spend", spend_events))
        for e, v, day in events
    ]
    labels = create_labels_df(
        spark,
        [
            (entity, str(make_timestamp(3, 9)))
            for entity in ("me", "mover", "gone", "none")
        ],
    )
    comparison_df = peer_comparison(
        labels, create_fact_log_df(spark, *rows), "spend", "plan", Days(30), "NA"
    ).drop("label_time")
    expected = [
        ("me", "gold", 4.0, 2, 15.0, -11.0),
        ("mover", "free", 43.0, 0, None, None),
    ]
    expected += [
        ("gone", None, 8.0, 0, None, None),
        ("none", None, None, 0, None, None),
    ]
    assert_same_rows(collect_rows(comparison_df), expected)


def test_students_t_matches_closed_forms_and_published_quantiles(spark):
    quantiles = {
        1: math.tan(0.475 * math.pi),
        2: 4.302652729749,
        10: 2.228138851986,
        10**13: 1.959963984540,
    }
    df = create_small_dataframe(
        spark, [*quantiles.items(), (None, 1.0)], "df bigint, t double"
    )
    t = F.col("t")
    dof = F.col("df")
    actual_df = df.select(
        dof,
        critical_value(dof, 0.95),
        two_sided_p_value(-t, dof),
        two_sided_p_value(t * math.inf, dof),
    )
    expected = [
        (degrees, quantile, 0.05, 0.0) for degrees, quantile in quantiles.items()
    ]
    assert_same_rows(collect_rows(actual_df), [*expected, (None,) * 4], tolerance=1e-10)


def test_slope_significance_for_noisy_perfect_and_degenerate_fits(spark):
    series = {
        "loose": [0, 1, 3],
        "perfect": [2.4e9 + n / 8 for n in range(7)],
        "two": [1, 2],
        "flat": [5, 5, 5],
    }
    df = create_small_dataframe(
        spark,
        [(name, float(x)) for name, values in series.items() for x in values],
        "name string, x double",
    )
    fits = slope_significance(rank_regression(df, ["name"], "x", errors=True))
    t = math.sqrt(27)
    noisy_fit = (
        "loose",
        9 / 14 / t * math.tan(0.475 * math.pi),
        1 - 2 * math.atan(t) / math.pi,
    )
    expected = [
        noisy_fit,
        ("perfect", 0.0, 0.0),
        ("two", None, None),
        ("flat", None, None),
    ]
    assert_same_rows(
        collect_rows(fits.select("name", "slope_half_width", "significance")),
        expected,
        tolerance=1e-6,
    )


def test_skewed_groups_beyond_key_limit_still_use_skew_plan(
    spark, configure, monkeypatch
):
    df = spark.range(205).selectExpr(
        "string(id div 50) as name", "if(id % 50 = 0, 900d, sin(id)) as x"
    )
    expected = collect_rows(
        clipped_statistics(df, ["name"], F.col("x"), deviations=3, most_clips=2)
    )
    monkeypatch.setattr(skew, "MOST_HEAVY_KEYS", 1)
    configure(skew.MAX_ROWS, 10)
    assert collect_rows(
        skew.find_skewed_groups(df, ["name"]).light(df).select("name").distinct()
    ) == [("4",)]
    assert_same_rows(
        collect_rows(
            clipped_statistics(df, ["name"], F.col("x"), deviations=3, most_clips=2)
        ),
        expected,
    )
