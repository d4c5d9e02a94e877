"""Tests for feature matrices, using inputs small enough to verify by hand."""

import re
from collections import Counter
from datetime import datetime

import pytest

from backglance import (
    BUILT_IN,
    STANDARD,
    Aggregate,
    Count,
    Feature,
    FeatureColumn,
    FeaturePlan,
    Formula,
    Kind,
    Months,
    PlanError,
    Sum,
    feature_matrix,
    features_at,
    point_features,
    prepare_labels,
    replace_nulls,
)
from backglance.jobs.legacy import compare_with_legacy, build_legacy_matrix
from backglance.sources.storage import create_small_dataframe
from backglance.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_data_dir,
    create_facts_df,
    create_labels_df,
    collect_rows,
)

NAN = float("nan")
BALANCES = [
    ("1", "balance", "2000", "2018-08-01 16:00:00"),
    ("1", "balance", "1500", "2018-08-01 15:00:00"),
    ("1", "balance", "1500", "2018-07-03 16:00:00"),
    ("1", "balance", "1500", "2018-06-29 16:00:00"),
    ("1", "balance", "1200", "2018-06-25 16:00:00"),
    ("2", "balance", "20000", "2018-07-03 16:00:00"),
    ("2", "balance", "20000", "2018-08-01 16:00:00"),
]
LABELS = [
    ("1", "2018-07-01 16:00:00"),
    ("1", "2018-08-01 16:00:00"),
    ("2", "2018-08-01 15:00:00"),
]


def test_standard_aggregates(spark):
    plan = FeaturePlan.grid(
        "balance:int", "count,sum,min,max,mean,stddev,skew,first,last", [1, 2]
    )
    july = (2, 2700.0, 1200.0, 1500.0, 1350.0, 212.13203435596427, 0.0, 1200.0, 1500.0)
    august_2m = (
        4,
        5700.0,
        1200.0,
        1500.0,
        1425.0,
        150.0,
        -1.1547005383792517,
        1200.0,
        1500.0,
    )
    august_1m = (2, 3000.0, 1500.0, 1500.0, 1500.0, 0.0, None, 1500.0, 1500.0)
    single_fact = (1, 20000.0, 20000.0, 20000.0, 20000.0, None, None, 20000.0, 20000.0)
    assert_same_rows(
        collect_rows(
            feature_matrix(
                create_labels_df(spark, LABELS), create_facts_df(spark, BALANCES), plan
            )
        ),
        [
            LABELS[0] + july + july,
            LABELS[1] + august_2m + august_1m,
            LABELS[2] + single_fact + single_fact,
        ],
    )


@pytest.mark.usefixtures("either_plan")
def test_window_bounds_are_exclusive_and_clamp_to_month_end(spark):
    bounds = {
        "2020-05-01 00:00:00": "2020-04-01 00:00",
        "2018-03-31 16:00:00": "2018-02-28 16:00",
        "2020-03-31 00:00:00": "2020-02-29 00:00",
        "1970-01-15 08:00:00": "1969-12-15 08:00",
        "0001-02-01 00:00:00": "0001-01-01 00:00",
    }
    facts = [
        (end, "a", value, time)
        for end, start in bounds.items()
        for value, time in (("1", f"{start}:00"), ("10", f"{start}:01"), ("100", end))
    ]
    labels = create_labels_df(spark, [(end, end) for end in bounds])
    plan = FeaturePlan.grid("a:int", "sum", [1, 9999])
    matrix = feature_matrix(labels, create_facts_df(spark, facts), plan)
    assert_same_rows(collect_rows(matrix), [(end, end, 11.0, 10.0) for end in bounds])


@pytest.mark.usefixtures("either_plan")
def test_label_rows_pass_through_and_duplicates_do_not_inflate_aggregates(spark):
    time = "2018-07-01 16:00:00"
    rows = [
        ("1", time, "x", 1),
        ("1", time, "x", 1),
        ("1", time, "", 2),
        ("1", "soon", "y", 3),
        ("", time, "z", 4),
    ]
    labels = prepare_labels(
        create_small_dataframe(
            spark, rows, "who string, at string, `a.b` string, weight int"
        )
    )
    matrix = feature_matrix(
        labels,
        create_facts_df(spark, BALANCES),
        FeaturePlan.grid("balance:int", "count,sum", [1]),
    )
    assert matrix.columns == [
        "entity",
        "a.b",
        "weight",
        "rawtime",
        "balance_count_1",
        "balance_sum_1",
    ]
    assert_same_rows(
        collect_rows(matrix),
        [("1", "x", 1, time, 2, 2700.0)] * 2
        + [("1", None, 2, time, 2, 2700.0), ("1", "y", 3, "soon", 0, None)],
    )


def test_inapplicable_aggregates_return_placeholder_without_facts(spark):
    labels = create_labels_df(spark, LABELS[:1])
    facts = create_facts_df(spark, [])
    plan = FeaturePlan.grid("a:string", "sum", [1])
    assert collect_rows(feature_matrix(labels, facts, plan)) == [(*LABELS[0], "NULL")]
    assert collect_rows(feature_matrix(labels, facts, plan, not_applicable=None)) == [
        (*LABELS[0], None)
    ]


def test_replace_nulls_fills_only_missing_features(spark):
    plan = FeaturePlan.grid("plan:string,balance:int", "count,max,last", [1])
    matrix = feature_matrix(
        create_labels_df(spark, [("1", None)]), create_facts_df(spark, BALANCES), plan
    )
    assert collect_rows(replace_nulls(matrix, plan, "-1")) == [
        ("1", None, 0, -1.0, -1.0, 0, "NULL", "-1")
    ]
    assert collect_rows(replace_nulls(matrix, plan, "NA")) == [
        ("1", None, "0", "NA", "NA", "0", "NULL", "NA")
    ]


def test_one_attribute_can_be_read_with_different_tombstones(spark):
    columns = [
        FeatureColumn(
            f"but_{tombstone}",
            Feature("balance", tombstone=tombstone),
            STANDARD["sum"],
            Months(6),
        )
        for tombstone in ("1500", "1200", None)
    ]
    matrix = feature_matrix(
        create_labels_df(spark, LABELS[:1]),
        create_facts_df(spark, BALANCES),
        FeaturePlan(tuple(columns)),
    )
    assert collect_rows(matrix) == [(*LABELS[0], 1200.0, 1500.0, 2700.0)]


@pytest.mark.usefixtures("either_plan")
def test_supports_user_defined_aggregates(spark):
    high_ratio = Formula(
        [Sum("if(value_num > 1300, 1, 0)"), Count("value_num")],
        lambda n_high, n: n_high / n,
        empty=0,
    )
    plan = FeaturePlan.grid(
        "balance:int", "high", [2], catalog=BUILT_IN.plus(Aggregate("high", high_ratio))
    )
    matrix = feature_matrix(
        create_labels_df(spark, [LABELS[1], ("3", LABELS[1][1])]),
        create_facts_df(spark, BALANCES),
        plan,
    )
    assert_same_rows(collect_rows(matrix.drop("rawtime")), [("1", 0.75), ("3", 0.0)])
    assert "high" not in BUILT_IN


def test_features_at_includes_all_entities_with_facts_before_cutoff(spark):
    extra_facts = [
        ("old", "memo", None, "1999-01-01 00:00:00"),
        ("new", "balance", "1", "2018-08-01 16:00:00"),
    ]
    plan = FeaturePlan.grid("balance:int", "count,last,num_flips", [1, 2])
    matrix = features_at(
        [datetime(2018, 8, 1, 16)], create_facts_df(spark, BALANCES + extra_facts), plan
    )
    assert_same_rows(
        collect_rows(matrix.drop("label_time")),
        [
            ("1", 4, 1500.0, 1, 2, 1500.0, 0),
            ("2", 1, 20000.0, 0, 1, 20000.0, 0),
            ("old", 0, None, 0, 0, None, 0),
        ],
    )


def test_legacy_matrix_orders_lexicographically_and_overcounts_duplicate_labels(spark):
    label_time = "2020-01-02 00:00:00"
    fact_time = "2020-01-01 00:00:00"
    values = [("twice", "9"), ("twice", "10"), ("once", "5")]
    facts = create_facts_df(
        spark, [(entity, "a", value, fact_time) for entity, value in values]
    )
    labels = create_labels_df(
        spark,
        [
            ("twice", label_time),
            ("twice", label_time),
            ("once", label_time),
            ("none", label_time),
            ("once", "soon"),
        ],
    )
    plan = FeaturePlan.grid("a:int", "count,min,max,sum,stddev,skew", [1])
    assert_same_rows(
        collect_rows(build_legacy_matrix(labels, facts, plan)),
        [("twice", label_time, 4, "10", "9", 38.0, 3**-0.5, 0.0)] * 2
        + [
            ("once", label_time, 1, "5", "5", 5.0, NAN, NAN),
            ("none", label_time, 0, None, None, None, None, None),
        ],
    )


def test_compare_with_legacy_counts_mismatched_rows(spark):
    label_time = "2020-01-02 00:00:00"
    fact_time = "2020-01-01 00:00:00"
    values = [
        ("twice", "4"),
        ("twice", "5"),
        ("ordered", "9"),
        ("ordered", "10"),
        ("wordy", "n/a"),
        ("plain", "007"),
    ]
    facts = create_facts_df(
        spark, [(entity, "a", value, fact_time) for entity, value in values]
    )
    labels = create_labels_df(
        spark,
        [
            (entity, label_time)
            for entity in ("twice", "twice", "ordered", "wordy", "plain", "none")
        ],
    )
    report = compare_with_legacy(
        labels, facts, FeaturePlan.grid("a:int", "count,max,mean", [1])
    )
    assert_same_rows(
        collect_rows(report),
        [("a_count_1", 6, 2, 1 / 3), ("a_max_1", 6, 2, 1 / 3), ("a_mean_1", 6, 0, 0.0)],
    )
    with pytest.raises(PlanError, match="gradient"):
        build_legacy_matrix(labels, facts, FeaturePlan.grid("a:int", "gradient", [1]))


def test_attributes_and_tombstones_support_special_characters(spark):
    # These synthetic names mimic markup and SQL injection.
    texts = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "100\\%",
        "`tick`",
        "'); drop table t; --",
        "a.b",
        "{0}",
    ]
    texts += ["é😀\n"]
    rows = [
        ("1", text, value, "2018-06-30 00:00:00")
        for text in texts
        for value in (text, "!")
    ]
    plan = FeaturePlan.grid(
        [Feature(text, Kind.CATEGORICAL, tombstone=text) for text in texts], "last", [1]
    )
    matrix = replace_nulls(
        feature_matrix(
            create_labels_df(spark, LABELS[:1]), create_facts_df(spark, rows), plan
        ),
        plan,
        "NA",
    )
    assert matrix.columns[2:] == [f"{text}_last_1" for text in reversed(texts)]
    assert collect_rows(matrix) == [(*LABELS[0], *["!"] * len(texts))]


def test_rejects_inputs_without_leading_string_columns(spark):
    with pytest.raises(TypeError, match="entity, time"):
        prepare_labels(spark.range(1))


def test_rejects_mismatched_entity_types(spark):
    labels = create_labels_df(spark, LABELS).selectExpr(
        "int(entity) as entity", "label_time"
    )
    with pytest.raises(TypeError, match="entity"):
        feature_matrix(
            labels,
            create_facts_df(spark, BALANCES),
            FeaturePlan.grid("balance:int", "sum", [1]),
        )


def test_more_columns_add_no_scan_join_or_shuffle(spark, capsys):
    warehouse = Warehouse(spark, get_data_dir("sf0.001"))
    node_counts = []
    for plan in (
        FeaturePlan.grid("spend:int,funds:int", "sum", [1]),
        FeaturePlan.grid(
            "spend:int,funds:int,tier:int,plan:string", STANDARD, [1, 2, 6, 18]
        ),
    ):
        feature_matrix(
            warehouse.labels(), warehouse.facts(*plan.attributes), plan
        ).explain("formatted")
        physical_plan = capsys.readouterr().out
        assert re.search(r"PushedFilters: \[.*In\(attribute", physical_plan)
        assert "Python" not in physical_plan
        nodes = "Scan", r"\w+Join", "Exchange"
        node_counts.append(
            [
                len(re.findall(rf"^\(\d+\) {node}", physical_plan, re.MULTILINE))
                for node in nodes
            ]
        )
        assert physical_plan.count("fact_log.parquet") == 1
    assert node_counts[0] == node_counts[1]


@pytest.mark.usefixtures("all_heavy")
def test_skew_plan_parses_hot_key_rows_once(spark, capsys):
    warehouse = Warehouse(spark, get_data_dir("sf0.001"))
    matrix = point_features(
        warehouse.points(),
        warehouse.facts("spend"),
        FeaturePlan.grid("spend:int", "sum", [1, 6]),
    )
    matrix.collect()
    matrix.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    scans = Counter(
        re.sub(r"#\d+", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", executed_plan)
    )
    assert scans == {"entity,attribute,value,rawtime": 2, "entity,rawtime": 2}
    assert not re.search("Cartesian|NestedLoop|SinglePartition", executed_plan)
