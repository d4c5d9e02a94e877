import json

import pytest

from backglance import Days, Dictionary, Feature, FeaturePlan, Kind, Months, PlanError
from backglance.plans.settings import JobSettings, parse_saved_options

CONFIG = {
    "static-features": "balance:int",
    "force-categorical": "null",
    "dynamic-features": "min,max",
    "window": "1,2",
    "labels-path": "labels",
    "eavt-path": "facts",
    "null-replacement": "",
    "output-path": "out",
}


def test_grid_orders_windows_and_features_in_reverse():
    names = FeaturePlan.grid("status:int,balance:int", "sum,min", [1, Days(30)]).names
    assert names == [
        *("balance_sum_30d", "balance_min_30d", "status_sum_30d", "status_min_30d"),
        *("balance_sum_1", "balance_min_1", "status_sum_1", "status_min_1"),
    ]


def test_grid_deduplicates_keeping_first_position_and_last_type():
    plan = FeaturePlan.grid("a:int, b:String,a:STRING,", "count, count", [6, 2, 6])
    assert plan.names == ["b_count_2", "a_count_2", "b_count_6", "a_count_6"]
    assert {column.feature.kind for column in plan} == {Kind.CATEGORICAL}


def test_unknown_aggregates_are_ignored_with_a_warning(caplog):
    assert FeaturePlan.grid("a:int", "wobble,sum", [1]).names == ["a_sum_1"]
    assert "wobble" in caplog.text
    with pytest.raises(PlanError, match="known aggregate"):
        FeaturePlan.grid("a:int", "wobble,SUM", [1])


def test_merging_plans_deduplicates_columns_and_rejects_name_conflicts():
    plan = FeaturePlan.grid("a:int", "last", [1])
    assert (plan + plan).names == ["a_last_1"]
    with pytest.raises(PlanError, match="a_last_1"):
        plan + FeaturePlan.grid("a:string", "last", [1])


def test_plan_round_trips_through_json():
    plan = FeaturePlan.grid(
        [Feature("a", Kind.CATEGORICAL, "NA"), Feature("b")],
        "count,gradient",
        [3, "7d"],
    )
    assert FeaturePlan.from_records(json.loads(json.dumps(plan.to_records()))) == plan


def test_window_length_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Months(0)


def test_non_empty_options_override_config_file():
    options = parse_saved_options(
        [
            "--window",
            "9",
            "--window",
            "6,",
            "--dynamic-features",
            "",
            "--null-replacement",
            "NA",
        ]
    )
    settings = JobSettings.resolve(json.dumps(CONFIG), options)
    assert settings == JobSettings(
        FeaturePlan.grid("balance:int", "min,max", [6]), "facts", "labels", "out", "NA"
    )


def test_force_categorical_overrides_declared_type():
    settings = JobSettings.resolve(
        json.dumps(CONFIG | {"force-categorical": "other, balance"}), {}
    )
    assert {column.feature.kind for column in settings.plan} == {Kind.CATEGORICAL}


@pytest.mark.parametrize(
    "change",
    [
        {"window": "1,three"},
        {"window": "0"},
        {"window": "10000"},
        {"window": "٣"},
        {"window": " , "},
        {"window": 3},
        {"static-features": "balance"},
        {"static-features": ":int"},
        {"dynamic-features": "gradient"},
        {"output-path": ""},
        {"null-replacement": None},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(PlanError):
        JobSettings.resolve(json.dumps(CONFIG | change), {})


@pytest.mark.parametrize("text", ['{"window": ', "[]", "{}"])
def test_rejects_invalid_config_file_despite_overrides(text):
    with pytest.raises(PlanError):
        JobSettings.resolve(text, CONFIG)


@pytest.mark.parametrize(
    "arguments", [["--horizon", "3"], ["--window"], [None, "1"], ["window", "1"]]
)
def test_rejects_unknown_or_malformed_saved_options(arguments):
    with pytest.raises(PlanError):
        parse_saved_options(arguments)


DICTIONARY = Dictionary(
    [
        "old:funds|type=continuous|tombstone=0",
        "new:funds|type=continuous|tombstone=NA|tombstone=-1|description=a = b|stray",
        "new:plan|type=categorical|tombstone=",
        None,
        "no entry|type=continuous",
        "x:trend_8_mth|source=old:funds|window=9 months|expression=gradient",
        "x:trend_8_mth|expression=gradient|source=old:funds|window=3 months",
        "x:of_category|source=new:plan|window=3 months|expression=mean",
        "x:of_derived|source=x:trend_8_mth|window=3 months|expression=mean",
        "x:wordy|source=new:funds|window=a few months|expression=mean",
        "x:unknown|source=new:funds|window=3 months|expression=wobble",
        "y:gauge_01_count_numflips_12m|encoding=int",
        "y:plan_spread_2m",
        "y:plan_count_0m",
    ]
)


def test_last_base_entry_for_attribute_takes_precedence():
    tombstones = [
        DICTIONARY.feature(name, Kind.CONTINUOUS).tombstone
        for name in ("funds", "plan", "undeclared")
    ]
    assert tombstones == ["-1", None, None]


def test_derived_features_use_declared_fields_and_source():
    declared = DICTIONARY.derived_features()
    [column] = declared.plan
    assert (column.name, column.window, column.feature.tombstone) == (
        "x:trend_8_mth",
        Months(3),
        "0",
    )
    assert list(declared.unusable) == [
        "x:of_category",
        "x:of_derived",
        "x:wordy",
        "x:unknown",
    ]


def test_coded_features_are_parsed_from_entry_names():
    declared = DICTIONARY.coded_features()
    [column] = declared.plan
    assert column.feature.attribute == "gauge_01_count"
    assert (column.aggregate.name, column.window) == ("num_flips", Months(12))
    assert list(declared.unusable) == ["y:plan_spread_2m", "y:plan_count_0m"]
