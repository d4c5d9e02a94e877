"""Compare whole-series statistics and transforms with reference implementations."""

import cmath
import random
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest

from backglance.operators import fourier
from backglance.operators.numbering import add_row_numbers
from backglance.operators.refit import clipped_statistics, robust_trend
from backglance.operators.series import geometric_mean, rank_regression
from backglance.operators.spectrum import activity_amplitudes
from backglance.sources.storage import create_small_dataframe
from tests.brute_force import line
from tests.support import assert_same_rows, create_facts_df, collect_rows

NAN = float("nan")


def create_numbers_df(spark, groups):
    rows = [(key, x) for key, numbers in groups.items() for x in numbers]
    return create_small_dataframe(spark, rows, "key string, value_num double")


def test_geometric_mean(spark):
    cases = {
        "plain": ([2, 8, None], 2, 4.0),
        "single": ([-8], 1, -8.0),
        "zero": ([0, -1, 5], 3, 0.0),
        "odd": ([-2, 8], 2, NAN),
        "even": ([-2, -8], 2, 4.0),
        "huge": ([1e300] * 50, 50, 1e300),
    }
    df = create_numbers_df(
        spark, {key: case[0] for key, case in cases.items()} | {"none": [None]}
    )
    expected = [(key, n, mean) for key, (_, n, mean) in cases.items()]
    assert_same_rows(collect_rows(geometric_mean(df, ["key"], "value_num")), expected)
    assert ("plain", 3, 0.0) in collect_rows(
        geometric_mean(df, ["key"], "value_num", nulls_as_zero=True)
    )


@pytest.mark.usefixtures("either_plan", "many_partitions")
def test_rank_regression(spark):
    rng = random.Random(3)
    random_groups = {
        "ties": [rng.randint(0, 40) for _ in range(500)],
        "level": [2.4e9 + rng.randint(0, 999) for _ in range(300)],
    }
    expected = [
        ("small", 3, 9 / 14, -0.5, 27 / 28),
        ("equal", 3, None, None, None),
        ("single", 1, None, None, None),
    ]
    for key, numbers in random_groups.items():
        sorted_numbers = sorted(numbers)
        ranks = list(range(len(numbers)))
        r2 = statistics.correlation(sorted_numbers, ranks) ** 2
        expected.append((key, len(numbers), *line(sorted_numbers, ranks), r2))
    df = create_numbers_df(
        spark,
        random_groups | {"small": [4, 1, 2, None], "equal": [0.1] * 3, "single": [5]},
    )
    assert_same_rows(collect_rows(rank_regression(df, ["key"], "value_num")), expected)


def test_rank_regression_error_estimates_require_at_least_three_values(spark):
    numbers = [1.0, 2.0, 2.0, 4.0, 9.0]
    coefficients, covariance = np.polyfit(numbers, range(5), 1, cov=True)
    rss = np.square(np.polyval(coefficients, numbers) - range(5)).sum()
    df = create_numbers_df(spark, {"five": numbers, "two": [1, 2], "equal": [3, 3, 3]})
    errors_df = rank_regression(df, ["key"], "value_num", errors=True).drop(
        "n", "slope", "intercept", "r2"
    )
    null_rows = [(key, None, None, None) for key in ("two", "equal")]
    assert_same_rows(
        collect_rows(errors_df),
        [("five", rss / 3, *np.sqrt(covariance.diagonal())), *null_rows],
    )


@pytest.mark.usefixtures("either_plan")
def test_clipped_statistics(spark):
    rng = random.Random(4)
    groups = {
        "tailed": [rng.lognormvariate(0, 1) for _ in range(300)],
        "endless": [3.0**power for power in range(60)],
        "on_the_limit": [-1.0, 1.0] + [0.0] * 17,
        "one_spike": [0.1] * 20 + [1e6],
        "single": [5.0],
    }
    expected = []
    for key, inliers in groups.items():
        n, n_clips = len(inliers), 0
        while n_clips < 10 and len(inliers) > 1:
            mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
            remaining = [x for x in inliers if abs(x - mean) <= 3 * stddev]
            if remaining == inliers:
                break
            inliers, n_clips = remaining, n_clips + 1
        expected.append(
            (
                key,
                n,
                len(inliers),
                n_clips,
                statistics.mean(inliers),
                statistics.stdev(inliers) if n > 1 else None,
            )
        )
    assert max(row[3] for row in expected) == 10
    assert_same_rows(
        collect_rows(
            clipped_statistics(
                create_numbers_df(spark, groups | {"none": [None]}), ["key"]
            )
        ),
        expected,
    )


@pytest.mark.usefixtures("either_plan")
def test_robust_trend(spark):
    rng = random.Random(5)
    series = {
        "spiked": [
            (i / 4, 3 * i / 4 + rng.gauss(0, 1) + (500 if i > 75 else 0))
            for i in range(80)
        ],
        "level": [(i // 2, 2.4e9 + rng.randint(0, 9999)) for i in range(30)],
        "flat": [(i, 7.0) for i in range(5)],
        "two": [(0, 1.0), (0.5, 2.0)],
    }
    expected = []
    for key, readings in series.items():
        days, numbers = zip(*readings)
        ols_fit = slope, intercept = line(days, numbers)
        for _ in range(10):
            residuals = [abs(y - intercept - slope * x) for x, y in readings]
            huber_delta = statistics.mean(residuals)
            slope, intercept = line(
                days,
                numbers,
                [1 if r <= huber_delta else huber_delta / r for r in residuals],
            )
        expected.append((key, len(readings), ols_fit[0], slope))
    series |= {"one_time": [(1, 1.0), (1, 2.0), (2, None)], None: [(0, 1.0), (1, 2.0)]}
    rows = [
        (key, datetime(2024, 3, 1) + timedelta(days=x), y)
        for key, readings in series.items()
        for x, y in readings
    ]
    facts = create_small_dataframe(
        spark, rows, "key string, fact_time timestamp_ntz, value_num double"
    )
    assert_same_rows(
        collect_rows(robust_trend(facts, ["key"])), expected, tolerance=1e-6
    )


@pytest.mark.usefixtures("many_partitions")
def test_rows_are_numbered_without_gaps_across_partitions(spark):
    df = spark.range(1000).selectExpr("string(id) as text")
    assert collect_rows(add_row_numbers(df.orderBy("text"), "no")) == list(
        enumerate(sorted(map(str, range(1000))), start=1)
    )
    assert collect_rows(add_row_numbers(df.filter("false").orderBy("text"), "no")) == []


_RNG = random.Random(6)
VALID_SERIES = [
    [complex(_RNG.gauss(0, 9), _RNG.gauss(0, 9)) for _ in range(n)]
    for n in (1, 2, 7, 8, 8, 30, 64)
]
VALID_SERIES += [[1 + 0j] * 4 + [0j] * 4]
INVALID_SERIES = [
    None,
    [],
    [None],
    [{"re": 1.0, "im": None}],
    [{"re": NAN, "im": 0.0}],
    [{"re": 0.0, "im": float("-inf")}],
]


@pytest.fixture
def series(spark):
    samples = [
        [{"re": x.real, "im": x.imag} for x in values] for values in VALID_SERIES
    ] + INVALID_SERIES
    return create_small_dataframe(
        spark, enumerate(samples), f"series_id bigint, samples {fourier.SAMPLES_TYPE}"
    )


def transform(values, sign):
    n = len(values)
    sums = [
        sum(
            x * cmath.exp(sign * 2j * cmath.pi * j * k / n)
            for j, x in enumerate(values)
        )
        for k in range(n)
    ]
    return sums if sign > 0 else [total / n for total in sums]


def assert_samples(result, expected):
    rows = [
        (series_id, index, x.real, x.imag)
        for series_id, values in enumerate(expected)
        for index, x in enumerate(values)
    ]
    assert_same_rows(
        collect_rows(fourier.explode_samples(result, "index")), rows, tolerance=1e-10
    )


def test_transforms_match_reference_dft(series):
    assert_samples(
        fourier.forward_transform(series),
        [transform(values, +1) for values in VALID_SERIES],
    )
    assert_samples(
        fourier.inverse_transform(series),
        [transform(values, -1) for values in VALID_SERIES],
    )


def test_forward_and_inverse_transforms_round_trip(series):
    assert_samples(
        fourier.inverse_transform(fourier.forward_transform(series)), VALID_SERIES
    )


def test_low_pass(series):
    def reference_low_pass(values):
        n = len(values)
        return transform(
            [x * (8 * min(k, n - k) <= n) for k, x in enumerate(transform(values, +1))],
            -1,
        )

    assert_samples(fourier.low_pass(series, 8), map(reference_low_pass, VALID_SERIES))


def test_invalid_series_are_reported(series):
    reasons = ["no_samples"] * 2 + ["missing_or_infinite_sample"] * 4
    assert_same_rows(
        collect_rows(fourier.find_invalid_series(series)),
        enumerate(reasons, start=len(VALID_SERIES)),
    )


def test_activity_spectrum_uses_hourly_buckets_and_includes_attributes_without_facts(
    spark,
):
    end, hours = datetime(2024, 3, 11), 48
    seconds_before = [0, 1, 3600, 3601, 3601, 77_400, 48 * 3600, 48 * 3600 + 1]
    rows = [("e", "a", None, str(end - timedelta(seconds=s))) for s in seconds_before]
    rows += [(None, "a", "1", "2024-03-10 12:00:00")]
    counts = np.bincount([47, 47, 46, 46, 26, 0], minlength=hours)
    expected = [
        (name, k, hours / k if k else None, abs(x) * (name == "a"))
        for name in ("a", "silent")
        for k, x in enumerate(transform(counts, +1)[: hours // 2 + 1])
    ]
    assert_same_rows(
        collect_rows(
            activity_amplitudes(
                create_facts_df(spark, rows), ["a", "silent"], end, hours
            )
        ),
        expected,
    )
