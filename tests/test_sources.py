"""Tests for source readers and table storage. All malformed input lines are synthetic."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from backglance import Kind, WideTable
from backglance.operators.skew import BROADCAST_ROWS
from backglance.sources import storage, warehouse
from backglance.sources.batches import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    partition_by_entity,
    partition_by_month,
)
from backglance.sources.delimited import (
    read_fact_files,
    read_label_files,
    write_delimited,
)
from backglance.sources.inputs import rejected_facts
from backglance.sources.lines import check_fact_lines, check_label_lines
from backglance.sources.location import Location
from backglance.sources.storage import read_table, create_small_dataframe, write_table
from tests.support import RAW_FACT_SCHEMA, assert_same_rows, collect_rows

TIME = "2024-01-01 00:00:00"


def test_delimited_files_round_trip_special_characters(spark, tmp_path):
    values = [
        None,
        " padded ",
        "a|b",
        '"quoted"',
        'a|"b"',
        "back\\slash",
        "ends\\",
        'a|\\"',
        "#",
        "é😀",
    ]
    values += [
        "two\nlines",
        "two\\nlines",
        "\r",
        "a|b\\",
        "a|b\\\\c",
        '"',
        '""',
        '""%41',
        "%41+\n",
        "\x00",
    ]
    rows = [
        ("﻿e", None, None, None),
        *((value or "e", "memo", value, TIME) for value in values),
        (None,) * 4,
    ]
    write_delimited(
        create_small_dataframe(spark, rows, RAW_FACT_SCHEMA), f"{tmp_path}/facts"
    )
    assert_same_rows(collect_rows(read_fact_files(spark, f"{tmp_path}/facts")), rows)
    assert_same_rows(collect_rows(read_label_files(spark, f"{tmp_path}/facts")), rows)
    assert spark.read.text(f"{tmp_path}/facts").count() == len(rows)


def test_label_column_count_is_inferred_from_widest_line(spark, tmp_path):
    (tmp_path / "labels.csv").write_text(f'1|{TIME}\n\n2|{TIME}|1|99.5\n"3|{TIME}\n')
    expected = [("1", TIME, None, None), ("2", TIME, "1", "99.5"), (None,) * 4]
    assert_same_rows(
        collect_rows(read_label_files(spark, f"{tmp_path}/labels.csv")), expected
    )
    assert (
        len(read_label_files(spark, f"{tmp_path}/labels.csv", least_fields=6).columns)
        == 6
    )


def test_readers_support_headers_custom_delimiters_and_empty_files(spark, tmp_path):
    (tmp_path / "facts.csv").write_text(f"entity,attribute,value,time\n1,a,2,{TIME}\n")
    (tmp_path / "empty.csv").write_text("")
    assert collect_rows(
        read_fact_files(spark, f"{tmp_path}/facts.csv", ",", header=True)
    ) == [("1", "a", "2", TIME)]
    assert read_label_files(spark, f"{tmp_path}/empty.csv").columns == ["_c0", "_c1"]


def test_fact_line_validation_reports_first_error(spark):
    cases = [
        ("tab", "", "unknown_feed"),
        ("pipe", None, "blank"),
        ("pipe", "  ", "blank"),
        ("pipe", "\t", "short"),
        ("pipe", '1|"a"x|2', "bad_quote"),
        ("comma", '"entity",attribute,value,time,more', "header"),
        ("pipe", "||", "short"),
        ("pipe", '""|||', "no_entity"),
        ("pipe", f"1||2|{TIME}", "no_attribute"),
        ("pipe", "1|a|2|2024-01-01", "bad_time"),
        ("comma", f"1,a,2,{TIME}", "bad_time"),
        ("comma", "1,a,,2024-01-01", "ok"),
        ("pipe", f'1|a|"x|y"|{TIME}|more', "ok"),
    ]
    lines_df = create_small_dataframe(
        spark, [row[:2] for row in cases], "feed string, line string"
    )
    assert_same_rows(
        collect_rows(check_fact_lines(lines_df).select("feed", "line", "verdict")),
        cases,
    )


def test_label_line_validation_reports_first_error(spark):
    cases = [
        ("comma", "1,2", "unknown_feed", None),
        ("colon", "id", "header", []),
        ("pipe", "id", "short", []),
        ("pipe", "entity|time|x", "header", ["x"]),
        ("colon", f":{TIME}", "no_entity", []),
        ("colon", f'"1:{TIME}', "ok", []),
        ("pipe", f'"1|{TIME}', "bad_quote", None),
        ("pipe", "1|", "bad_time", []),
        ("pipe", f'1|{TIME}||"a|b"|', "ok", [None, "a|b", None]),
    ]
    lines_df = create_small_dataframe(
        spark, [row[:2] for row in cases], "feed string, line string"
    )
    assert_same_rows(
        collect_rows(
            check_label_lines(lines_df).select("feed", "line", "verdict", "extras")
        ),
        cases,
    )


def test_rejected_facts_preserve_raw_text(spark):
    rejected = [
        ("", None, "1", "?", "no_entity"),
        ("e", "", "1", TIME, "no_attribute"),
        ("e", "a", "1", "?", "bad_time"),
    ]
    raw_df = create_small_dataframe(
        spark, [row[:4] for row in rejected] + [("e", "a", None, TIME)], RAW_FACT_SCHEMA
    )
    assert_same_rows(collect_rows(rejected_facts(raw_df)), rejected)


def test_wide_table_melts_by_column_type(spark, caplog):
    timestamp = datetime(2024, 1, 1)
    rows = [
        ("e", timestamp, True, "", 3, float("nan"), ["x"]),
        ("", timestamp, True, "a", 1, 1.0, []),
        ("e", None, True, "a", 1, 1.0, []),
    ]
    schema = "who string, at timestamp_ntz, frozen boolean, name string, `a.b` tinyint, debt float, tags array<string>"
    table = WideTable(create_small_dataframe(spark, rows, schema), "who", "at")
    assert [feature.kind for feature in table.features.values()] == [
        Kind.CATEGORICAL
    ] * 2 + [Kind.CONTINUOUS] * 2
    assert table.unsupported == {"tags": "array<string>"}
    assert "tags" in caplog.text
    expected = [
        ("e", "frozen", "categorical", None, "true", timestamp),
        ("e", "a.b", "continuous", 3.0, None, timestamp),
    ]
    assert_same_rows(collect_rows(table.melt()), expected)


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/out")
    assert collect_rows(
        write_table(spark.range(1).toDF("other"), f"{tmp_path}/out")
    ) == [(0,)]
    [backup_path] = (tmp_path / "_replaced" / "out").iterdir()
    assert read_table(spark, str(backup_path)).count() == 3
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    path = f"{tmp_path}/out"

    def simulate_failed_write():
        with pytest.raises(Exception, match="stopped"):
            write_table(
                spark.range(9).selectExpr(
                    "if(id = 8, raise_error('stopped'), id) as other"
                ),
                path,
            )

    simulate_failed_write()
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    write_table(spark.range(3), path)
    simulate_failed_write()
    assert_same_rows(
        collect_rows(read_table(spark, path).select("id")), [(0,), (1,), (2,)]
    )
    write_table(spark.range(1).toDF("other"), path)
    assert [row.asDict() for row in read_table(spark, path).collect()] == [{"other": 0}]


def test_write_table_can_overwrite_its_source(spark, tmp_path):
    with storage.cached(write_table(spark.range(3), f"{tmp_path}/out")) as stored_df:
        assert collect_rows(
            write_table(stored_df.selectExpr("sum(id) as id"), f"{tmp_path}/out")
        ) == [(3,)]


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    assert table.read() is None
    table.append(spark.range(2), 0)
    table.append(spark.range(50), 0)
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) as id"), 1
        )
    assert table.batches() == [0]
    table.append(spark.range(2, 3), 1)
    assert_same_rows(
        collect_rows(BatchTable(spark, str(tmp_path)).read()), [(0,), (1,), (2,)]
    )


def get_input_partitions(df):
    """Return the distinct (batch, partition) directory names of the DataFrame's input files."""
    return {tuple(file.split("/")[-4::2]) for file in df.inputFiles()}


def test_keyed_table_returns_latest_rows_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], F.substring("key", 1, 1), most_pieces=2
    )
    for batch_id, keys in enumerate(["a1 a2 b1 c1", "a2 b2", "", "a3 c1", "a3"]):
        table.upsert(
            create_small_dataframe(
                spark,
                [(key, batch_id) for key in keys.split()],
                "key string, version int",
            ),
            batch_id,
        )
    assert_same_rows(
        collect_rows(table.read()),
        [("a1", 0), ("a2", 1), ("a3", 4), ("b1", 0), ("b2", 1), ("c1", 3)],
    )
    lookup_keys_df = create_small_dataframe(
        spark, [["c1"], ["c1"], ["z9"]], "key string"
    )
    assert collect_rows(table.near(lookup_keys_df, ["key"], before=3)) == [("c1", 0)]
    written_df = spark.read.parquet(f"{tmp_path}/batch=3").select("key")
    assert_same_rows(collect_rows(written_df), [("a1",), ("a2",), ("a3",), ("c1",)])
    assert {
        batch
        for batch, partition in get_input_partitions(table.read())
        if partition == "part=a"
    } == {"batch=3", "batch=4"}


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_small_batch_reads_only_matching_month_partitions(
    spark, tmp_path, configure, most_broadcast
):
    def create_monthly_df(*keys):
        rows = [(entity, datetime(2024, month, 1)) for entity, month in keys]
        return create_small_dataframe(spark, rows, "entity string, at timestamp_ntz")

    configure(BROADCAST_ROWS, most_broadcast)
    table = PartitionedTable(spark, str(tmp_path), partition_by_month("at"))
    table.append(create_monthly_df(), 0)
    assert table.read().columns == ["entity", "at"]
    table.append(
        create_monthly_df(
            *((entity, month) for entity in ("e", None) for month in range(1, 13))
        ),
        1,
    )
    unseen_df = table.unseen(
        create_monthly_df(("e", 3), (None, 3), ("f", 3)), ["entity", "at"], before=2
    )
    assert collect_rows(unseen_df) == [("f", datetime(2024, 3, 1))]
    assert get_input_partitions(unseen_df) == {("batch=1", "part=24-03-b0")}


def test_keyed_table_rejects_out_of_order_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], F.lit("all"))
    table.upsert(spark.range(1), 5)
    with pytest.raises(ValueError, match="too late"):
        table.upsert(spark.range(1), 4)


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert storage.new_run_dir(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(make_cluster_session({}))


def test_oversized_config_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_SETTINGS_ROWS", 2)
    with pytest.raises(ValueError, match="settings"):
        warehouse.collect_config_rows(spark.range(3))


def test_repeated_read_lists_only_new_batches(spark, tmp_path, monkeypatch):
    table = PartitionedTable(spark, str(tmp_path / "table"), partition_by_entity())
    listed_urls = []
    original_names = Location.names
    table.append(create_small_dataframe(spark, [["a"]], "entity string"), 0)
    assert collect_rows(table.read()) == [("a",)]
    table.append(create_small_dataframe(spark, [["b"]], "entity string"), 1)
    monkeypatch.setattr(
        Location,
        "names",
        lambda location: listed_urls.append(location.url) or original_names(location),
    )
    assert sorted(collect_rows(table.read())) == [("a",), ("b",)]
    assert any("batch=1" in url for url in listed_urls) and not any(
        "batch=0" in url for url in listed_urls
    )
