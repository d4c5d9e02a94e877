"""End-to-end tests for batch jobs. All input files, including their invalid records, are synthetic."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from backglance import Dictionary, FeaturePlan
from backglance.jobs import command_line
from backglance.jobs.backfill import Backfill, month_starts
from backglance.jobs.declared_features import build_declared_features
from backglance.jobs.export import export_in_time_order
from backglance.jobs.fact_store import FactStore
from backglance.jobs.feature_job import InvalidRowCounts, run_on_raw_files
from backglance.jobs.ingest import convert_archive, load_fact_lines, load_label_lines
from backglance.jobs.refresh import StoredMatrix, extend_matrix
from backglance.jobs.saved_jobs import matrix_path, run_saved_jobs
from backglance.queries import jobs as job_queries
from backglance.sources.lines import check_fact_lines, read_lines
from backglance.sources.storage import create_small_dataframe
from backglance.sources.warehouse import SCHEMAS
from tests.support import (
    assert_same_rows,
    create_facts_df,
    create_labels_df,
    collect_rows,
)

JANUARY = "2024-01-20 00:00:00"
FEBRUARY = "2024-02-10 00:00:00"
MARCH = "2024-03-01 00:00:00"
FACTS = [
    ("1", "funds", "9", JANUARY),
    ("1", "funds", "10", FEBRUARY),
    ("2", "plan", "gold", FEBRUARY),
]


@pytest.fixture
def config(tmp_path):
    lines = [
        "entity|attribute|value|time",
        *("|".join(fact) for fact in FACTS),
        f"|other|1|{MARCH}",
    ]
    (tmp_path / "facts.csv").write_text("\n".join(lines))
    (tmp_path / "labels.csv").write_text(f"1|{MARCH}|bad\n2|soon|\n|never|good\n")
    return {
        "static-features": "funds:int",
        "force-categorical": "null",
        "dynamic-features": "max",
        "window": "1,2,",
        "labels-path": f"{tmp_path}/labels.csv",
        "eavt-path": f"{tmp_path}/facts.csv",
        "null-replacement": "null",
        "output-path": f"{tmp_path}/matrix",
    }


def test_job_accepts_short_options_and_counts_invalid_rows(spark, config):
    path_args = [
        "-l",
        config["labels-path"],
        "-e",
        config["eavt-path"],
        "-o",
        config["output-path"],
    ]
    result = command_line.run(
        [
            "-s",
            "funds:int",
            "-f",
            "null",
            "-d",
            "min",
            "-w",
            "1,2,",
            "-n",
            "-1",
            *path_args,
        ],
        spark,
    )
    assert result.matrix.columns == [
        "entity",
        "_c2",
        "rawtime",
        "funds_min_2",
        "funds_min_1",
    ]
    assert_same_rows(
        collect_rows(result.matrix),
        [("1", "bad", MARCH, 9.0, 10.0), ("2", None, "soon", -1.0, -1.0)],
    )
    assert result.faults == InvalidRowCounts(1, 1, 1, 2)


def test_rerun_with_overrides_overwrites_output(spark, config, tmp_path):
    (tmp_path / "job.json").write_text(json.dumps(config))
    command_line.run(["-c", f"{tmp_path}/job.json"], spark)
    overrides = ["--force-categorical", "funds", "--window", "6"]
    command_line.run(
        ["--config-path", (tmp_path / "job.json").as_uri(), *overrides], spark
    )
    stored_df = spark.read.option("mergeSchema", True).parquet(config["output-path"])
    assert stored_df.columns[3:] == ["funds_max_6"]
    assert_same_rows(
        collect_rows(stored_df),
        [("1", "bad", MARCH, "NULL"), ("2", None, "soon", "NULL")],
    )


def run_job(spark, config, tmp_path, *options):
    (tmp_path / "job.json").write_text(json.dumps(config))
    return command_line.run(["-c", f"{tmp_path}/job.json", *options], spark).matrix


def test_legacy_mode_compares_strings_fans_out_duplicates_and_ignores_force_categorical(
    spark, config, tmp_path
):
    (tmp_path / "labels.csv").write_text(f"1|{MARCH}\n1|{MARCH}\n2|{MARCH}\n1|soon\n")
    options = "--legacy", "true", "-d", "max,sum", "-w", "2", "-f", "funds", "-n", "NA"
    expected = [("1", MARCH, "9", 38.0)] * 2 + [("2", MARCH, None, None)]
    assert_same_rows(collect_rows(run_job(spark, config, tmp_path, *options)), expected)


def test_job_supports_day_based_windows(spark, config, tmp_path):
    matrix = run_job(spark, config | {"window": "20d,21d,2"}, tmp_path, "-d", "sum")
    assert matrix.columns[3:] == ["funds_sum_2", "funds_sum_21d", "funds_sum_20d"]
    assert collect_rows(matrix.filter("entity = '1'")) == [
        ("1", "bad", MARCH, 19.0, 10.0, None)
    ]
    assert run_job(spark, config, tmp_path, "-w", "7d").columns[3:] == ["funds_max_7d"]


def test_dictionary_file_overrides_feature_and_window_options(
    spark, config, tmp_path, caplog
):
    entries = [
        "p:funds|type=continuous|tombstone=9",
        "p:low|source=p:funds|window=1 months|expression=count",
    ]
    entries += [
        "p:low|source=p:funds|window=2 months|expression=min",
        "p:funds_count_2m",
        "p:funds_often",
    ]
    (tmp_path / "dictionary.txt").write_text("\r\n".join(entries))
    matrix = run_job(
        spark,
        config | {"window": ""},
        tmp_path,
        "--dictionary-path",
        f"{tmp_path}/dictionary.txt",
    )
    assert (
        matrix.columns[3:] == ["p:low", "p:funds_count_2m"]
        and "p:funds_often is unusable" in caplog.text
    )
    assert_same_rows(
        collect_rows(matrix),
        [("1", "bad", MARCH, 10.0, 2), ("2", None, "soon", None, 0)],
    )


def test_empty_labels_produce_declared_columns(spark, config, tmp_path):
    (tmp_path / "labels.csv").write_text("")
    matrix = run_job(spark, config | {"label-fields": "4"}, tmp_path)
    assert (
        matrix.columns[:4] == ["entity", "_c2", "_c3", "rawtime"] and matrix.isEmpty()
    )


def test_attribute_names_are_case_sensitive(spark, config, tmp_path):
    settings = config | {
        "static-features": "Funds:int,funds:int",
        "window": "2",
        "null-replacement": "-1",
    }
    entries = [
        "p:funds|type=continuous",
        "p:Funds|type=continuous",
        "p:funds_count_2m",
        "p:Funds_count_2m",
    ]
    entries += [
        f"p:{name}_top|source=p:{name}|window=2 months|expression=max"
        for name in ("funds", "Funds")
    ]
    landed_at = datetime(2024, 4, 1)
    tables = {
        "fact_log": [
            (*fact, landed_at) for fact in [*FACTS, ("1", "Funds", "7", FEBRUARY)]
        ],
        "label_rows": [("1", MARCH, None, None, landed_at)],
        "dictionary_lines": enumerate(entries),
        "job_configs": [
            ("both", json.dumps(settings | {"legacy": 1}), None),
            ("days", None, ["--window", "3d"]),
        ],
    }
    for name, rows in tables.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def collect_features(query):
        return dict(
            collect_rows(query(spark, str(tmp_path)).select("feature", "result"))
        )

    counts = {"p:funds_count_2m": 2, "p:Funds_count_2m": 1}
    max_values = {"p:funds_top": 10, "p:Funds_top": 7}
    assert (
        collect_features(job_queries.feature_job_coded_names) == counts
        and collect_features(job_queries.feature_job_dictionary) == max_values
    )
    assert (
        collect_features(job_queries.feature_job_dictionary_file) == counts | max_values
    )
    expected_report = [
        ("both", True, ["funds_max_2", "Funds_max_2"], 1, 0),
        ("days", False, None, None, None),
    ]
    assert_same_rows(
        collect_rows(job_queries.feature_jobs_from_configs(spark, str(tmp_path))),
        expected_report,
    )
    stored_row = (
        run_job(spark, settings, tmp_path).filter("entity = '1'").first().asDict()
    )
    assert (stored_row["funds_max_2"], stored_row["Funds_max_2~2"]) == (10, -1)


BAD_ARGUMENTS = [
    ["--horizon", "3"],
    ["--win", "3"],
    ["-w", "x"],
    ["-w", "0d"],
    ["-c", "/no/such/file.json"],
]
BAD_ARGUMENTS += [
    ["--legacy", "maybe"],
    ["--label-fields", "many"],
    ["--dictionary-path", "/no/such/file.txt"],
]


@pytest.mark.parametrize("extra", BAD_ARGUMENTS)
def test_invalid_arguments_fail_before_writing_output(spark, config, tmp_path, extra):
    with pytest.raises(SystemExit) as exc_info:
        command_line.run(
            [arg for key, value in config.items() for arg in (f"--{key}", value)]
            + extra,
            spark,
        )
    assert exc_info.value.code != 0
    assert not (tmp_path / "matrix").exists()


def test_raw_file_job_drops_only_quarantined_lines(spark, config, tmp_path):
    (tmp_path / "labels.csv").write_text(
        f'1\nentity|time\n1|{MARCH}|a||b\n"2|{MARCH}\n \n'
    )
    plan = FeaturePlan.grid("funds:int", "count", [2])
    paths = config["eavt-path"], config["labels-path"]
    matrix = run_on_raw_files(
        spark, *paths, plan, f"{tmp_path}/matrix", f"{tmp_path}/quarantine"
    )
    assert_same_rows(
        collect_rows(matrix), [("1", [], None, 0), ("1", ["a", None, "b"], MARCH, 2)]
    )
    rejected = [("facts", "header"), ("facts", "no_entity")]
    rejected += [("labels", "header"), ("labels", "bad_quote"), ("labels", "blank")]
    assert_same_rows(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/quarantine").select("input", "verdict")
        ),
        rejected,
    )


def test_saved_jobs_apply_their_own_configs_in_shared_pass(spark, config, tmp_path):
    config_json = json.dumps(config | {"dynamic-features": "max,last", "window": "1"})
    jobs = [
        ("plain", config_json, None),
        (
            "../forced",
            config_json,
            ["--force-categorical", "funds", "--null-replacement", "none"],
        ),
        ("stray", config_json, ["--horizon", "3"]),
        ("days", config_json, ["--window", "3d"]),
        ("nothing", None, []),
    ]
    configs = create_small_dataframe(spark, jobs, SCHEMAS["job_configs"])
    labels = create_labels_df(spark, [("1", MARCH), ("2", MARCH)])
    output_dir = f"{tmp_path}/jobs"
    report = run_saved_jobs(configs, labels, create_facts_df(spark, FACTS), output_dir)
    feature_names = ["funds_max_1", "funds_last_1"]
    assert_same_rows(
        collect_rows(report),
        [
            ("plain", True, feature_names, 2, 2, None),
            ("../forced", True, feature_names, 2, 1, None),
            ("stray", False, None, None, None, "unknown option '--horizon'"),
            (
                "days",
                False,
                None,
                None,
                None,
                "window '3d' is no integer from 1 to 9999",
            ),
            ("nothing", False, None, None, None, "eavt-path is missing"),
        ],
    )
    default_rows, categorical_rows = (
        collect_rows(spark.read.parquet(matrix_path(output_dir, name)).drop("rawtime"))
        for name, _, _ in jobs[:2]
    )
    assert_same_rows(default_rows, [("1", 10.0, 10.0), ("2", None, None)])
    assert_same_rows(categorical_rows, [("1", "NULL", "10"), ("2", "NULL", "none")])
    assert not (tmp_path / "matrix").exists()


def test_declared_features_job_writes_matrix_and_invalid_entries(spark, tmp_path):
    declared_features = Dictionary(
        ["p:funds_numflips_2m", "p:funds_spread_2m"]
    ).coded_features()
    labels = create_labels_df(spark, [("1", MARCH)]).drop("rawtime")
    matrix = build_declared_features(
        declared_features, labels, create_facts_df(spark, FACTS), str(tmp_path)
    )
    assert matrix.first().asDict() == {
        "entity": "1",
        "rawtime": MARCH,
        "p:funds_numflips_2m": 1,
    }
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/unusable_entries").select("entry")
    ) == [("p:funds_spread_2m",)]


def create_lines_df(spark, feed, lines):
    return create_small_dataframe(
        spark,
        [(7, line_no, feed, line) for line_no, line in enumerate(lines, start=1)],
        SCHEMAS["fact_lines"],
    )


def test_reloading_fact_lines_appends_only_new_lines(spark, tmp_path):
    lines = [f"1|funds|9|{MARCH}", "cut|", f"1|funds|9|{MARCH}"]
    load_fact_lines(create_lines_df(spark, "pipe", lines[:2]), str(tmp_path))
    loaded_df = load_fact_lines(create_lines_df(spark, "pipe", lines), str(tmp_path))
    assert_same_rows(
        collect_rows(loaded_df),
        [
            (7, line_no, "1", "funds", "9", 9.0, datetime(2024, 3, 1))
            for line_no in (1, 3)
        ],
    )
    assert [
        row[:4] for row in collect_rows(spark.read.parquet(f"{tmp_path}/quarantine"))
    ] == [(7, 2, "cut|", "short")]


def test_every_label_line_is_loaded_or_quarantined(spark, tmp_path):
    loaded_df = load_label_lines(
        create_lines_df(spark, "colon", ["id", f"1:{MARCH}", "1:soon"]), str(tmp_path)
    )
    expected = [
        (7, 1, "header", None, None, None),
        (7, 2, "ok", "1", datetime(2024, 3, 1), []),
        (7, 3, "bad_time", None, None, None),
    ]
    assert_same_rows(collect_rows(loaded_df), expected)


def test_archive_conversion_round_trips_facts(spark, tmp_path):
    lines = ['1,memo,"a,b|c",2024-03-01,more', ' 1,memo,say "hi",2024-03-01']
    lines += ["1,memo,,2024-03-01", '1,memo,a|"b,2024-03-01']
    convert_archive(create_lines_df(spark, "comma", lines), str(tmp_path))
    converted_df = check_fact_lines(read_lines(spark, f"{tmp_path}/converted", "pipe"))
    expected = [("1", "a,b|c", MARCH), (" 1", 'say "hi"', MARCH), ("1", None, MARCH)]
    assert_same_rows(
        collect_rows(converted_df.select("entity", "value", "rawtime")), expected
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line_no", "reason")
    ) == [(4, "unquotable")]


def test_job_preserves_special_characters_in_converted_archives(
    spark, config, tmp_path
):
    values = ["a|b\\", "a|b\\\\c", 'say "hi"', "back\\n"]
    archive = [
        f"{entity_id},memo,{value},2024-02-10" for entity_id, value in enumerate(values)
    ]
    convert_archive(create_lines_df(spark, "comma", archive), str(tmp_path))
    (tmp_path / "labels.csv").write_text(
        "".join(f"{n}|{MARCH}\n" for n in range(len(values)))
    )
    options = (
        "-e",
        f"{tmp_path}/converted",
        "-s",
        "memo:string",
        "-d",
        "last",
        "-w",
        "1",
    )
    assert [
        row[-1]
        for row in sorted(collect_rows(run_job(spark, config, tmp_path, *options)))
    ] == values


def test_fact_store_merge_inserts_updates_deletes_and_reinserts(spark, tmp_path):
    def create_batch(day, **values_by_entity):
        landed_at = datetime(2024, 2, day)
        rows = [
            (entity, "a", value, JANUARY, landed_at)
            for entity, values in values_by_entity.items()
            for value in values
        ]
        return create_small_dataframe(
            spark, [*rows, ("x", "a", "1", "soon", landed_at)], SCHEMAS["fact_log"]
        )

    store = FactStore(spark, str(tmp_path))
    initial_batch = create_batch(
        2,
        kept=["1", "1"],
        fixed=["9"],
        gone=["1"],
        back=["NA"],
        tied=[None, "10", "9"],
        buried=["NA"],
    )
    store.merge(initial_batch, 0)
    for _ in range(2):
        store.merge(
            create_batch(3, fixed=[None], gone=["NA"], back=["2"]).union(
                create_batch(1, buried=["1"], kept=["7"])
            ),
            1,
        )
    expected = [("kept", "1"), ("fixed", None), ("back", "2"), ("tied", "9")]
    assert_same_rows(collect_rows(store.read().select("entity", "value")), expected)
    changes = spark.read.parquet(f"{tmp_path}/facts/batch=1").select("entity", "change")
    assert_same_rows(
        collect_rows(changes),
        [("fixed", "update"), ("gone", "delete"), ("back", "insert")],
    )
    assert store.quarantine.read().count() == 3


def test_refresh_upserts_only_new_and_affected_rows(spark, tmp_path):
    late_facts = [
        ("1", "funds", "5", "2024-02-20 00:00:00"),
        ("2", "funds", None, FEBRUARY),
        ("2", "plan", "free", FEBRUARY),
    ]
    stored_matrix = StoredMatrix(
        spark, str(tmp_path), FeaturePlan.grid("funds:int", "sum", [1])
    )
    stored_matrix.build(
        create_labels_df(spark, [("1", FEBRUARY), ("1", MARCH), ("2", MARCH)]),
        create_facts_df(spark, FACTS),
    )
    new_labels = create_labels_df(spark, [("2", MARCH), ("3", MARCH)])
    for _ in range(2):
        stored_matrix.refresh(
            1,
            new_labels,
            create_facts_df(spark, late_facts),
            create_facts_df(spark, FACTS + late_facts),
        )
    expected = [
        ("1", 9.0, "kept"),
        ("1", 15.0, "updated"),
        ("2", None, "kept"),
        ("3", None, "inserted"),
    ]
    assert_same_rows(collect_rows(stored_matrix.read().drop("label_time")), expected)
    assert spark.read.parquet(f"{tmp_path}/batch=1").count() == 2


def test_extend_matrix_preserves_existing_rows_and_values(spark):
    rows = [("1", MARCH, -99.0)] * 2 + [("1", None, None)]
    stored_df = create_small_dataframe(
        spark, rows, "entity string, rawtime string, funds_min_1 double"
    )
    extended_df = extend_matrix(
        stored_df,
        create_facts_df(spark, FACTS),
        FeaturePlan.grid("funds:int", "min", [1, 2]),
    )
    assert extended_df.columns == ["entity", "rawtime", "funds_min_2", "funds_min_1"]
    assert_same_rows(
        collect_rows(extended_df),
        [("1", MARCH, 9.0, -99.0)] * 2 + [("1", None, None, None)],
    )


def test_backfill_resumes_and_overwrites_individual_partitions(spark, tmp_path):
    def list_partition_files(day):
        return set((tmp_path / f"as_of={day}").glob("*.parquet"))

    january, february, march = month_starts(date(2024, 1, 15), date(2024, 3, 1))
    plan = FeaturePlan.grid("funds:int", "sum", [12])
    facts = create_facts_df(spark, FACTS)
    Backfill(spark, str(tmp_path), plan).fill(facts, [january, february])
    backfill = Backfill(spark, str(tmp_path), plan)
    february_files = list_partition_files(february)
    assert backfill.fill(facts, [january, february, march]) == [march]
    assert list_partition_files(february) == february_files
    march_files = list_partition_files(march)
    backfill.rewrite(create_facts_df(spark, FACTS * 2), [february])
    assert list_partition_files(march) == march_files
    assert_same_rows(
        collect_rows(backfill.read()),
        [("1", february, 18.0), ("1", march, 19.0), ("2", march, None)],
    )


@pytest.mark.usefixtures("many_partitions")
def test_export_sorts_globally_by_time_and_entity_string(spark, tmp_path):
    time_expr = "make_timestamp_ntz(2024, 1, 3 - int(id) % 3, 0, 0, 0) as label_time"
    export_in_time_order(
        spark.range(300).selectExpr("string(id) as entity", time_expr),
        f"{tmp_path}/sorted",
    )
    files = sorted(tmp_path.glob("sorted/*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["row_no"] for row in rows] == list(range(1, 301))
    assert rows == sorted(rows, key=lambda row: (row["rawtime"], row["entity"]))
