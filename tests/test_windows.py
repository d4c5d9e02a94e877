"""Test both execution strategies of every window operator against a brute-force reference."""

import cmath
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backglance import (
    BUILT_IN,
    STANDARD,
    FeaturePlan,
    Kind,
    Months,
    features_at,
    point_features,
    prepare_facts,
)
from backglance.functions.aggregates import VALUE_COUNT, decayed
from backglance.jobs.fact_store import build_fact_history
from backglance.operators import pairs, skew
from backglance.operators.latest import get_latest_values
from backglance.operators.long_features import category_counts
from backglance.operators.skew import (
    BAND_ROWS,
    BROADCAST_ROWS,
    MAX_ROWS,
    find_skewed_entities,
)
from backglance.operators.spectrum import window_amplitudes
from backglance.operators.window_gaps import slice_pairwise_distances
from backglance.operators.window_scan import WindowScan
from backglance.plans.features import PlanError
from backglance.sources.storage import create_small_dataframe
from tests.brute_force import (
    FACT_SCHEMA,
    POINT_SCHEMA,
    Fact,
    aggregate,
    generate_edge_case_data,
    get_facts_in_window,
)
from tests.support import (
    RAW_FACT_SCHEMA,
    assert_same_rows,
    get_query_plan,
    collect_rows,
)

POINTS, FACTS = generate_edge_case_data()


@pytest.fixture
def points(spark):
    return create_small_dataframe(
        spark,
        POINTS + POINTS[:9] + [(None, POINTS[0][1]), ("busy", None)],
        POINT_SCHEMA,
    )


@pytest.fixture
def facts(spark):
    keys = "entity", "attribute", "fact_time"
    null_key_facts = [
        fact._replace(**{key: None}) for fact in FACTS[:9] for key in keys
    ]
    return create_small_dataframe(spark, FACTS + null_key_facts, FACT_SCHEMA)


def brute_force_features(plan, points, facts, is_visible=lambda fact, label_time: True):
    def compute_feature(column, entity, label_time):
        window = (
            column.window.length
            if isinstance(column.window, Months)
            else column.window.suffix
        )
        window_facts = [
            f
            for f in get_facts_in_window(
                facts, entity, column.feature.attribute, label_time, window
            )
            if is_visible(f, label_time)
        ]
        return aggregate(
            column.aggregate.name, window_facts, column.feature.kind == Kind.CATEGORICAL
        )

    return [
        (*point, *(compute_feature(column, *point) for column in plan))
        for point in points
    ]


@pytest.mark.usefixtures("either_plan")
def test_built_in_aggregates_match_brute_force(points, facts):
    plan = FeaturePlan.grid("amount:double,state:string", BUILT_IN, [1, 2, "1d", "30d"])
    assert_same_rows(
        collect_rows(point_features(points, facts, plan)),
        brute_force_features(plan, POINTS, FACTS),
    )


@pytest.mark.usefixtures("either_plan")
def test_supports_per_attribute_windows(points, facts):
    plan = FeaturePlan.grid("amount:double", "sum", [1]) + FeaturePlan.grid(
        "state:string", "count", [3, "9d"]
    )
    assert_same_rows(
        collect_rows(point_features(points, facts, plan)),
        brute_force_features(plan, POINTS, FACTS),
    )


@pytest.mark.usefixtures("either_plan")
def test_includes_only_facts_known_before_label_time(points, facts):
    plan = FeaturePlan.grid("amount:double", STANDARD, [1, 3, "9d"])
    features_df = point_features(
        points, facts.withColumnRenamed("landed_at", "known_at"), plan
    )
    expected = brute_force_features(
        plan, POINTS, FACTS, lambda fact, label_time: fact.landed_at < label_time
    )
    assert_same_rows(collect_rows(features_df), expected)


@pytest.mark.usefixtures("either_plan")
def test_corrections_and_deletions_apply_only_after_arrival(points, facts):
    def get_facts_as_of(label_time):
        known_facts = sorted(
            (f for f in FACTS if f.landed_at < label_time),
            key=lambda f: (f.landed_at, f.value or ""),
        )
        return [
            f
            for f in {
                (f.entity, f.attribute, f.fact_time): f for f in known_facts
            }.values()
            if f.value != "NA"
        ]

    plan = FeaturePlan.grid(
        "amount:double,state:string", "count,sum,last", [1, 3, "9d"]
    )
    expected = [
        row
        for point in POINTS
        for row in brute_force_features(plan, [point], get_facts_as_of(point[1]))
    ]
    assert_same_rows(
        collect_rows(point_features(points, build_fact_history(facts), plan)), expected
    )


@pytest.mark.usefixtures("either_plan")
def test_decayed_sums_apply_half_life_at_points_and_cutoffs(points, facts):
    windows = [3, "9d"]
    catalog = BUILT_IN.plus(decayed("fading", 2.5))
    plan = FeaturePlan.grid("amount:double", "fading", windows, catalog=catalog)

    def compute_expected(selected_points, is_visible=lambda fact, label_time: True):
        def compute_decayed_sum(entity, label_time, window):
            window_facts = [
                f
                for f in get_facts_in_window(
                    FACTS, entity, "amount", label_time, window
                )
                if is_visible(f, label_time)
            ]
            return sum(
                (
                    (f.value_num or 0)
                    * 0.5 ** ((label_time - f.fact_time) / timedelta(2.5))
                    for f in window_facts
                ),
                0.0,
            )

        return [
            (
                *point,
                *(compute_decayed_sum(*point, window) for window in reversed(windows)),
            )
            for point in selected_points
        ]

    assert_same_rows(
        collect_rows(point_features(points, facts, plan)), compute_expected(POINTS)
    )
    point_in_time_df = point_features(
        points, facts.withColumnRenamed("landed_at", "known_at"), plan
    )
    assert_same_rows(
        collect_rows(point_in_time_df),
        compute_expected(POINTS, lambda fact, label_time: fact.landed_at < label_time),
    )
    cutoff_rows = collect_rows(
        features_at([datetime(2024, 3, 1), datetime(2024, 4, 2)], facts, plan)
    )
    assert len(cutoff_rows) >= 4
    assert_same_rows(cutoff_rows, compute_expected(row[:2] for row in cutoff_rows))


def test_window_spanning_too_many_half_lives_is_rejected():
    with pytest.raises(PlanError):
        FeaturePlan.grid(
            "amount:double", "fading", [24], catalog=BUILT_IN.plus(decayed("fading", 1))
        )


@pytest.mark.usefixtures("all_heavy")
@pytest.mark.parametrize(
    ("chosen", "limits"),
    [
        (POINTS[3::7], {}),
        (POINTS[::5], {}),
        (POINTS[3::7], {BROADCAST_ROWS: 0}),
        (POINTS, {}),
    ],
    ids=["sparse", "midnights", "too_many_to_broadcast", "dense"],
)
def test_skewed_entities_match_brute_force_across_label_distributions(
    spark, facts, configure, chosen, limits
):
    for config_key, value in limits.items():
        configure(config_key, value)
    plan = FeaturePlan.grid("amount:double", "count,sum,first,last", [1, 3, "1d"])
    features_df = point_features(
        create_small_dataframe(spark, chosen, POINT_SCHEMA), facts, plan
    )
    assert_same_rows(
        collect_rows(features_df), brute_force_features(plan, chosen, FACTS)
    )


def test_skewed_entities_beyond_key_limit_still_bypass_join(
    points, facts, configure, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_HEAVY_KEYS", 1)
    configure(MAX_ROWS, 50)
    non_skewed_df = (
        find_skewed_entities(points, facts)
        .light(facts)
        .select("entity")
        .dropna()
        .distinct()
    )
    assert collect_rows(non_skewed_df) == [("unlabelled",)]
    plan = FeaturePlan.grid("amount:double", "count", [1])
    assert_same_rows(
        collect_rows(point_features(points, facts, plan)),
        brute_force_features(plan, POINTS, FACTS),
    )


def test_entity_is_skewed_when_join_pairs_per_row_exceed_threshold(spark):
    df = spark.range(800).selectExpr("if(id < 390, 'paired', 'scanned') as entity")
    assert collect_rows(find_skewed_entities(df, df).heavy(df).distinct()) == [
        ("scanned",)
    ]


@pytest.mark.usefixtures("all_heavy")
def test_rank_slopes_for_dense_labels_are_split_across_tasks(points, facts, configure):
    configure(BAND_ROWS, 40)
    plan = FeaturePlan.grid("amount:double", "slope", [2])
    assert_same_rows(
        collect_rows(point_features(points, facts, plan)),
        brute_force_features(plan, POINTS, FACTS),
    )


def test_small_label_set_uses_time_predicate_pushdown_and_broadcast_semi_join(
    spark, tmp_path
):
    raw_rows = [
        (fact.entity, fact.attribute, fact.value, str(fact.fact_time)) for fact in FACTS
    ]
    unmatched_rows = [
        (f"other {index}", *row[1:]) for index, row in enumerate(raw_rows * 2)
    ]
    create_small_dataframe(
        spark, raw_rows + unmatched_rows, RAW_FACT_SCHEMA
    ).write.parquet(f"{tmp_path}/log")
    march_points = [point for point in POINTS if point[1].month == 3]
    plan = FeaturePlan.grid("amount:double", "count", [1])
    facts_df = prepare_facts(spark.read.parquet(f"{tmp_path}/log"))
    features_df = point_features(
        create_small_dataframe(spark, march_points, POINT_SCHEMA), facts_df, plan
    )
    (pushed_filters,) = [
        line
        for line in get_query_plan(features_df).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        "GreaterThanOrEqual(rawtime,2024-01-" in pushed_filters
        and "LessThanOrEqual(rawtime,2024-03-31" in pushed_filters
    )
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(features_df)
    assert_same_rows(
        collect_rows(features_df), brute_force_features(plan, march_points, FACTS)
    )


def test_salted_join_spreads_single_entity_across_partitions(spark):
    points_df = create_small_dataframe(
        spark, [("house", label_time) for _, label_time in POINTS], POINT_SCHEMA
    )
    series_df = (
        spark.range(100_000)
        .selectExpr("if(id < 0, 'other', 'house') as entity", "id % 5 as kind")
        .distinct()
    )
    partition_ids_df = skew.salted_join(points_df, series_df, ["entity"]).selectExpr(
        "spark_partition_id()"
    )
    assert len(set(collect_rows(partition_ids_df))) > 4


def test_join_to_aggregate_splits_skewed_partition(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    df = spark.range(20_000, numPartitions=8).selectExpr("id", "least(id, 100) as key")
    joined_df = skew.join_to_aggregate(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 20_000 and "skew=true" in get_query_plan(
        joined_df
    )


def test_daily_labels_preaggregate_skewed_entity_into_three_buckets_per_day(spark):
    facts_df = spark.range(10 * 1440).selectExpr(
        "'house' as entity",
        "'1' as value",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, int(id)) as fact_time",
    )
    points_df = create_small_dataframe(
        spark, [("house", datetime(2024, 1, day)) for day in range(1, 11)], POINT_SCHEMA
    )
    assert (
        WindowScan([Months(1)], {"n": VALUE_COUNT}, ["entity"])
        .cells(points_df, facts_df)
        .count()
        == 3 * 10
    )


@pytest.mark.parametrize(
    "aggregates", [set(BUILT_IN) - {"num_flips", "slope"}, {"num_flips"}]
)
def test_features_at_shared_cutoffs(facts, aggregates):
    cutoffs = [label_time for _, label_time in POINTS[:100:9]]
    expected_points = {
        (fact.entity, cutoff)
        for fact in FACTS
        for cutoff in cutoffs
        if fact.fact_time < cutoff
    }
    plan = FeaturePlan.grid(
        "amount:double,state:string", sorted(aggregates), [1, 9999, "30d"]
    )
    assert_same_rows(
        collect_rows(features_at(cutoffs, facts, plan)),
        brute_force_features(plan, expected_points, FACTS),
    )


@pytest.mark.usefixtures("either_plan")
def test_aggregates_are_numerically_stable_with_large_offsets_and_past_outliers(spark):
    rng = random.Random(2)
    start = datetime(2024, 1, 1)
    readings = [
        (start + timedelta(hours=7 * i, microseconds=i), 2.4e9 + rng.randint(0, 500))
        for i in range(400)
    ]
    readings += [(start, 1e18), (start, 0.5)]
    facts = [
        Fact("e", "funds", str(value), value, timestamp, timestamp)
        for timestamp, value in readings
    ]
    points = [("e", start + timedelta(days=day, hours=5)) for day in range(33, 120, 7)]
    plan = FeaturePlan.grid("funds:long", "stddev,skew,gradient,slope", [1])
    features_df = point_features(
        create_small_dataframe(spark, points, POINT_SCHEMA),
        create_small_dataframe(spark, facts, FACT_SCHEMA),
        plan,
    )
    assert_same_rows(
        collect_rows(features_df), brute_force_features(plan, points, facts)
    )


@pytest.mark.usefixtures("either_plan")
def test_window_facts_returns_all_matches_and_keeps_unmatched_points(points, facts):
    states_df = facts.filter("attribute = 'state'").select(
        "entity", "value", "fact_time"
    )
    expected = [
        (*point, *fact)
        for point in POINTS
        for fact in [
            (f.value, f.fact_time)
            for f in get_facts_in_window(FACTS, point[0], "state", point[1], 1)
        ]
        or [(None, None)]
    ]
    assert_same_rows(
        collect_rows(pairs.window_facts(points, states_df, Months(1))), expected
    )


@pytest.mark.usefixtures("either_plan")
def test_category_counts(points, facts):
    expected = []
    for entity, label_time in POINTS:
        counts = Counter(
            f.value
            for f in get_facts_in_window(FACTS, entity, "state", label_time, 2)
            if f.value is not None
        )
        expected += [
            (entity, label_time, value, n, n / counts.total())
            for value, n in counts.items()
        ]
    assert_same_rows(
        collect_rows(
            category_counts(points, facts.filter("attribute = 'state'"), Months(2))
        ),
        expected,
    )


def test_tombstone_hides_older_values(points, facts):
    expected = []
    for entity, label_time in POINTS:
        history = [
            (f.fact_time, f.value)
            for f in get_facts_in_window(FACTS, entity, "state", label_time, 999)
            if f.value
        ]
        fact_time, value = max(history, default=(None, "NA"))
        value_and_age = (
            (None, None)
            if value == "NA"
            else (value, int((label_time - fact_time).total_seconds()))
        )
        expected.append((entity, label_time, *value_and_age))
    latest_df = get_latest_values(points, facts, ["state"], tombstone="NA")
    assert "Join" not in get_query_plan(latest_df)
    assert_same_rows(collect_rows(latest_df), expected)


@pytest.mark.usefixtures("either_plan")
def test_window_amplitudes(points, facts):
    def compute_amplitude(entity, label_time, k):
        window_facts = get_facts_in_window(FACTS, entity, "amount", label_time, "32d")
        start = label_time - timedelta(days=32)
        terms = (
            (f.value_num or 0)
            * cmath.exp(2j * cmath.pi * k * (f.fact_time - start).days / 32)
            for f in window_facts
        )
        return abs(sum(terms, 0j))

    amplitudes_df = window_amplitudes(
        points, facts.filter("attribute = 'amount'"), 32, {"level": 0, "fast": 5}
    )
    assert_same_rows(
        collect_rows(amplitudes_df),
        [
            (*point, compute_amplitude(*point, 0), compute_amplitude(*point, 5))
            for point in POINTS
        ],
    )


@pytest.mark.usefixtures("either_plan")
def test_sketches_stay_within_error_bounds_on_large_windows(spark):
    num_rows, start = 90_000, datetime(2024, 1, 1)
    facts_df = spark.range(num_rows).selectExpr(
        "'e' as entity",
        "'a' as attribute",
        "string(id * 7919 % 50021) as value",
        "double(id * 7919 % 50021) as value_num",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, int(id)) as fact_time",
    )
    points_df = create_small_dataframe(
        spark,
        [("e", start + timedelta(hours=hours)) for hours in range(1, 1500, 97)],
        POINT_SCHEMA,
    )
    plan = FeaturePlan.grid("a:int", "distinct,p50,p90", ["30d"])
    for _, label_time, distinct_count, *quantiles in collect_rows(
        point_features(points_df, facts_df, plan)
    ):
        end = (label_time - start) // timedelta(minutes=1)
        values = np.arange(max(end - 43_200 + 1, 0), end) * 7919 % 50021
        assert distinct_count == pytest.approx(len(set(values)), rel=0.05)
        for probability, estimate in zip((0.5, 0.9), quantiles):
            assert (values < estimate).mean() <= probability + 0.01
            assert (values <= estimate).mean() >= probability - 0.01


def test_skewed_entity_with_one_label_per_fact_is_detected_and_aggregated(spark):
    """Joining this entity's labels to its facts would take ten billion comparisons."""
    facts_df = spark.range(101_000).selectExpr(
        "if(id < 100000, 'house', string(id)) as entity",
        "'a' as attribute",
        "'1' as value",
        "1d as value_num",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, int(id)) as fact_time",
    )
    points_df = facts_df.selectExpr("entity", "fact_time as label_time")
    assert collect_rows(
        find_skewed_entities(points_df, facts_df)
        .heavy(facts_df)
        .select("entity")
        .distinct()
    ) == [("house",)]
    features_df = point_features(
        points_df, facts_df, FeaturePlan.grid("a:int", "count", ["30d"])
    )
    expected = sum(min(minute, 43_199) for minute in range(100_000))
    assert collect_rows(features_df.selectExpr("count(*)", "sum(a_count_30d)")) == [
        (101_000, expected)
    ]


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_fact_pruning_does_not_change_features(spark, facts, configure, most_broadcast):
    configure(BROADCAST_ROWS, most_broadcast)
    plan = FeaturePlan.grid("amount:double", "count", [1, "40d"])
    selected_points = POINTS[60:76]
    points_df = create_small_dataframe(spark, selected_points, POINT_SCHEMA)
    pruned_df = pairs.prune_facts_to_windows(points_df, facts, plan.windows)
    assert pruned_df.count() < len(FACTS)
    assert_same_rows(
        collect_rows(point_features(points_df, pruned_df, plan)),
        brute_force_features(plan, selected_points, FACTS),
    )


def test_fact_pruning_handles_later_label_with_earlier_window_start(spark, facts):
    plan = FeaturePlan.grid("amount:double", "count", [1])
    selected_points = [
        ("busy", datetime(2024, 3, 30, 23)),
        ("busy", datetime(2024, 3, 31)),
    ]
    points_df = create_small_dataframe(spark, selected_points, POINT_SCHEMA)
    pruned_df = pairs.prune_facts_to_windows(points_df, facts, plan.windows)
    assert_same_rows(
        collect_rows(point_features(points_df, pruned_df, plan)),
        brute_force_features(plan, selected_points, FACTS),
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 400), st.integers(1, 60), st.booleans())
def test_slice_pairwise_distances_match_brute_force(seed, size, n_slices, sliding):
    rng = np.random.default_rng(seed)
    values = rng.integers(-20, 20, size).astype(float)
    weights = rng.integers(1, 4, size).astype(float)
    ends = np.sort(rng.integers(0, size + 1, n_slices))
    starts = np.maximum(ends - size // 2, 0) if sliding else rng.integers(0, ends + 1)
    weighted_distances = np.abs(values[:, None] - values) * np.outer(weights, weights)
    expected = [
        weighted_distances[start:end, start:end].sum() / 2
        for start, end in zip(starts, ends)
    ]
    assert slice_pairwise_distances(
        values, weights, np.zeros(size), starts, ends
    ) == pytest.approx(expected)
