"""Tests for the strict parsers. The malformed numbers, timestamps and lines are synthetic."""

from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import functions as F

from backglance.functions.parsing import (
    parse_integer,
    parse_date_as_timestamp,
    parse_number,
    parse_timestamp,
    split_fields,
)
from backglance.functions.times import (
    interval_literal,
    epoch_micros,
    epoch_seconds,
    timestamp_literal,
    format_timestamp,
)
from backglance.sources.storage import create_small_dataframe
from tests.support import collect_rows


def read(spark, parser, texts):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", parser(F.col("text")))))


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "+7": 7.0,
        ".5": 0.5,
        "4.": 4.0,
        "007": 7.0,
        "2E0": 2.0,
        "  -1.5e-2 ": -0.015,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1F",
        "1,250.00",
    ]
    invalid += ["٤٢", "7\n", "\t7", "1e", "- 1"]
    expected = valid | dict.fromkeys(invalid)
    assert read(spark, parse_number, expected) == expected


def test_parse_integer_accepts_only_64_bit_integers(spark):
    expected = {
        " +7 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "4.": None,
        "1e1": None,
    }
    assert read(spark, parse_integer, expected) == expected


def test_parse_timestamp_uses_strict_format_without_time_zone(spark):
    valid = [
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59",
        "2024-03-10 02:30:00",
    ]
    valid += ["9999-12-31 23:59:59"]
    invalid = [
        None,
        "",
        "2023-02-29 10:15:00",
        "0000-01-01 00:00:00",
        "2023-7-4 9:05:00",
        "2023-01-01T00:00:00",
    ]
    invalid += ["2023-01-01 24:00:00", "2016-12-31 23:59:60"]
    invalid += [" 2023-01-01 00:00:00", "2023-01-01 00:00:00\n", "2023-01-01"]
    seconds = {
        text: int((datetime.fromisoformat(text) - datetime(1970, 1, 1)).total_seconds())
        for text in valid
    }
    assert read(
        spark, lambda text: epoch_seconds(parse_timestamp(text)), valid + invalid
    ) == seconds | dict.fromkeys(invalid)
    assert read(spark, lambda text: format_timestamp(parse_timestamp(text)), valid) == {
        text: text for text in valid
    }


def test_epoch_micros_is_exact_before_and_after_unix_epoch(spark):
    expected = {
        "1969-12-31 23:59:59.999999": -1,
        "2024-03-10 02:30:00.000001": 1_710_037_800_000_001,
    }
    assert (
        read(spark, lambda text: epoch_micros(text.cast("timestamp_ntz")), expected)
        == expected
    )


def test_dates_parse_as_midnight_timestamps(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024-02-29 00:00:00": None,
    }
    assert read(spark, parse_date_as_timestamp, expected) == expected


def reference_split_line(line):
    fields, rest = [], line + "|"
    while rest:
        if rest.startswith('"'):
            field, _, rest = rest[1:].partition('"')
            if not rest.startswith("|"):
                return None
            rest = rest[1:]
        else:
            field, _, rest = rest.partition("|")
        fields.append(field)
    return fields


def test_split_fields_matches_reference_implementation(spark):
    lines = [
        "".join(characters)
        for size in range(7)
        for characters in product('a|"\\', repeat=size)
    ]
    lines += ['"' + "x|" * 50_000 + '"|end', '"q"|' * 20_000]
    assert read(spark, lambda line: split_fields(line, "|"), lines) == {
        line: reference_split_line(line) for line in lines
    }


def test_timestamp_and_interval_literals_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    duration = timedelta(days=7, microseconds=1)
    df = spark.range(1).select(
        timestamp_literal(dst_gap_time),
        timestamp_literal(dst_gap_time) - interval_literal(duration),
    )
    assert collect_rows(df) == [(dst_gap_time, dst_gap_time - duration)]
