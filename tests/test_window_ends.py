"""Test that numeric first/last aggregates avoid sorting every (label, fact, window) combination."""

from datetime import datetime

from backglance import STANDARD, FeaturePlan, point_features
from backglance.sources.storage import create_small_dataframe
from tests.brute_force import FACT_SCHEMA, POINT_SCHEMA, Fact
from tests.support import get_query_plan

# Synthetic values by month, with ties at the first and last numeric timestamps and non-numeric values at and beyond both.
TIED_VALUES = {
    1: [None],
    2: [5.0, None, 3.0, 4.0],
    3: [-9.0, 99.0],
    4: [7.0, 8.0, None, 6.0],
    5: [None],
}


def build_feature_matrix(spark, aggregates, values_by_month=TIED_VALUES):
    facts = [
        Fact(
            "a",
            "amount",
            str(value),
            value,
            datetime(2024, month, 10),
            datetime(2024, month, 11),
        )
        for month, values in values_by_month.items()
        for value in values
    ]
    points = [("a", datetime(2024, month, 1)) for month in (2, 4, 6)]
    plan = FeaturePlan.grid("amount:double", aggregates, [1, 6])
    return point_features(
        create_small_dataframe(spark, points, POINT_SCHEMA),
        create_small_dataframe(spark, facts, FACT_SCHEMA),
        plan,
    )


def test_standard_numeric_aggregates_avoid_sort_aggregate(spark):
    features_df = build_feature_matrix(spark, STANDARD)
    assert "SortAggregate" not in get_query_plan(features_df)
    first_last_df = features_df.orderBy("label_time").select(
        "amount_first_1", "amount_last_1", "amount_first_6", "amount_last_6"
    )
    assert list(map(tuple, first_last_df.collect())) == [
        (None,) * 4,
        (-9.0, 99.0, 3.0, 99.0),
        (None, None, 3.0, 8.0),
    ]


def test_numeric_first_and_last_add_no_extra_shuffle(spark):
    for aggregates in ("count", "first,last", "first,last,num_flips"):
        assert (
            get_query_plan(build_feature_matrix(spark, aggregates)).count(") Exchange")
            == 2
        )


def test_last_aggregate_does_not_change_sum_rounding(spark):
    for aggregates in ("sum", "sum,last"):
        features_df = build_feature_matrix(spark, aggregates, {1: [0.3, 0.2, 0.1]})
        assert [row.amount_sum_6 for row in features_df.collect()] == [
            0.3 + 0.2 + 0.1
        ] * 3
