"""Compare built-in queries that have no SQL equivalent with NumPy reference results on the stored tables."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from backglance.queries import ingest, numeric, windows
from backglance.queries.common_sql import (
    TYPED_CTES,
    grid,
    window_predicate,
    column_list,
    number,
    with_matrix_cte,
)
from tests.support import (
    assert_same_rows,
    connect,
    get_data_dir,
    get_query_plan,
    collect_rows,
)

LOSS_INPUTS = grid("spend", "count", [1]) + grid("spend funds", "mean", [6])
OUTCOME_INPUTS = LOSS_INPUTS + grid("tier", "mean", [12])
CANDIDATES = grid("funds spend tier", "count mean", [1, 6, 18])
SHRINKAGE = 0.05


@pytest.fixture
def run(spark):
    return lambda query, scale="sf0.001": collect_rows(
        query(spark, get_data_dir(scale))
    )


def fetch_rows(sql, scale="sf0.001"):
    return connect(get_data_dir(scale)).sql(sql).fetchall()


def load_model_inputs(columns, scale="sf0.001", **options):
    """Return the (entity, rawtime) keys, outcomes and signed-log features, with NaN for missing values."""
    ctes = with_matrix_cte(columns, **options)
    rows = fetch_rows(
        f"{ctes} SELECT entity, rawtime, outcome, {column_list(columns)} FROM matrix",
        scale,
    )
    values = np.array([row[2:] for row in rows], float)
    return (
        [row[:2] for row in rows],
        values[:, 0],
        np.sign(values[:, 1:]) * np.log1p(np.abs(values[:, 1:])),
    )


def with_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def fit_logistic_regression(x, y):
    x, penalty = with_intercept(x), np.diag([0] + [2 * 0.0005 * len(y)] * x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * probs * (1 - probs) @ x + penalty, (probs - y) @ x + penalty @ weights
        )
    return weights


def nan_to_none(value):
    return None if np.isnan(value) else float(value)


def fetch_window_values(attribute, column, months):
    list_expr = f"coalesce(list({column}) FILTER ({column} IS NOT NULL), [])"
    from_clause = f"points p LEFT JOIN facts f ON f.entity = p.entity AND attribute = '{attribute}' AND {window_predicate(months)}"
    return dict(
        fetch_rows(
            f"{TYPED_CTES} SELECT (p.entity, p.rawtime), {list_expr} FROM {from_clause} GROUP BY 1"
        )
    )


def is_quantile(estimate, numbers, q, rank_error):
    return (
        np.mean(np.less(numbers, estimate)) - rank_error
        <= q
        <= np.mean(np.less_equal(numbers, estimate)) + rank_error
    )


def apply_low_pass_filter(x):
    k = np.arange(len(x))
    return np.fft.ifft(np.fft.fft(x) * (8 * np.minimum(k, len(x) - k) <= len(x)))


@pytest.mark.parametrize(
    ("query", "transform"),
    [
        (numeric.fourier_forward, lambda x: np.fft.fft(x.conj()).conj()),
        (numeric.fourier_inverse, lambda x: np.fft.fft(x) / len(x)),
        (numeric.fourier_low_pass, apply_low_pass_filter),
    ],
)
def test_fourier_transforms_match_numpy_for_all_valid_series(run, query, transform):
    expected = []
    for series_id, samples in fetch_rows(
        "SELECT series_id, [[s.re, s.im] FOR s IN samples] FROM signal_series"
    ):
        if samples and np.isfinite(np.array(samples, float)).all():
            expected += [
                (series_id, k, z.real, z.imag)
                for k, z in enumerate(transform(np.array(samples) @ [1, 1j]))
            ]
    assert_same_rows(run(query), expected, tolerance=1e-5)


def test_activity_spectrum(run):
    hour_expr = "(epoch(fact_time) - epoch(TIMESTAMP '2025-01-01')) / 3600"
    expected = []
    for attribute in ("spend", "funds"):
        hours = np.ravel(
            fetch_rows(
                f"{TYPED_CTES} SELECT {hour_expr} FROM facts WHERE attribute = '{attribute}' AND {hour_expr} < 0"
            )
        )
        amplitudes = np.abs(np.fft.rfft(np.histogram(hours, np.arange(-32_768, 1))[0]))
        expected += [
            (attribute, k, 32_768 / k if k else None, amplitude)
            for k, amplitude in enumerate(amplitudes)
        ]
    assert_same_rows(run(numeric.activity_spectrum), expected)


@pytest.mark.parametrize("query", [numeric.robust_gradient, numeric.activity_spectrum])
def test_fixed_time_range_filters_are_pushed_down(spark, query):
    assert "LessThanOrEqual(rawtime,2025-01-01 23:59:59)" in get_query_plan(
        query(spark, get_data_dir("sf0.001"))
    )


def test_robust_gradients(run):
    days_expr = "(epoch(fact_time) - epoch(TIMESTAMP '2024-01-01')) / 86400"
    expected = []
    predicate = "attribute = 'funds' AND value_num IS NOT NULL AND fact_time > '2023-01-01' AND fact_time < '2025-01-01'"
    series_sql = f"{TYPED_CTES} SELECT entity, list({days_expr}), list(value_num) FROM facts WHERE {predicate} GROUP BY 1"
    for entity, x, y in fetch_rows(series_sql):
        if len(set(x)) > 1:
            y = np.array(y) - np.median(y)
            robust_fit = ols_fit = np.polyfit(x, y, 1)
            for _ in range(10):
                residuals = np.abs(y - np.polyval(robust_fit, x)) + 1e-300
                robust_fit = np.polyfit(
                    x,
                    y,
                    1,
                    w=np.sqrt(
                        residuals.mean() / np.maximum(residuals, residuals.mean())
                    ),
                )
            expected.append((entity, len(x), ols_fit[0], robust_fit[0]))
    assert_same_rows(run(numeric.robust_gradient), expected, tolerance=1e-4)


def test_clipped_statistics_and_rank_significance(run):
    expected_stats = []
    significance = {
        row[:2]: row[2:] for row in run(numeric.rank_regression_significance)
    }
    series_sql = f"{TYPED_CTES} SELECT entity, attribute, list(value_num) FROM facts WHERE value_num IS NOT NULL GROUP BY ALL"
    for *key, numbers in fetch_rows(series_sql):
        inliers, n_clips = np.array(numbers), 0
        while (
            n_clips < 10
            and np.ptp(inliers)
            and (
                is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers = inliers[~is_outlier]
            n_clips = n_clips + 1
        if key[1] in ("spend", "funds"):
            stddev = inliers.std(ddof=1) if len(inliers) > 1 else None
            expected_stats.append(
                (*key, len(numbers), len(inliers), n_clips, inliers.mean(), stddev)
            )
        if len(set(numbers)) == len(numbers) == 4:
            # With two degrees of freedom, the p-value is one minus the correlation.
            correlation = np.corrcoef(np.sort(numbers) - min(numbers), range(4))[0, 1]
            n, slope, half_width, p_value = significance[tuple(key)]
            expected = (
                4,
                1 - correlation,
                4.3026527 * math.sqrt(abs(correlation**-2 - 1) / 2),
            )
            assert (n, p_value, half_width / slope) == pytest.approx(expected, abs=1e-6)
    assert_same_rows(run(numeric.clipped_series_stats), expected_stats, tolerance=1e-6)


def test_window_sketches(run):
    devices_12m = fetch_window_values("device", "value", 12)
    devices_1m = fetch_window_values("device", "value", 1)
    expected = [
        (
            *key,
            len(devices_12m[key]),
            float(len(set(devices_12m[key]))),
            len(devices_1m[key]),
            float(len(set(devices_1m[key]))),
        )
        for key in devices_12m
    ]
    actual = [
        (*row[:3], float(row[3]), row[4], float(row[5]))
        for row in run(windows.approx_window_distinct)
    ]
    assert_same_rows(actual, expected, tolerance=0.05)

    spend_6m = fetch_window_values("spend", "value_num", 6)
    for *key, n, median, p90 in run(windows.approx_window_quantiles):
        numbers = spend_6m.pop(tuple(key))
        assert n == len(numbers) and (median is None) == (p90 is None) == (n == 0)
        assert (
            n == 0
            or is_quantile(median, numbers, 0.5, 0.01)
            and is_quantile(p90, numbers, 0.9, 0.01)
        )
    assert not spend_6m


def test_attribute_sketches(run):
    agg_exprs = "count(DISTINCT entity), list(value), list(value_num) FILTER (value_num IS NOT NULL)"
    reference = dict(
        fetch_rows(
            f"{TYPED_CTES} SELECT attribute, ({agg_exprs}) FROM facts WHERE value IS NOT NULL GROUP BY 1"
        )
    )
    frequent_values = []
    for attribute, n_values, n_numbers, *distinct_counts, p01, median, p99 in run(
        ingest.approx_attribute_profile
    ):
        n_entities, values, numbers = reference.pop(attribute)
        assert (n_values, n_numbers) == (len(values), len(numbers or []))
        assert distinct_counts == pytest.approx(
            [n_entities, len(set(values))], rel=0.05
        )
        for q, estimate in ((0.01, p01), (0.5, median), (0.99, p99)):
            assert (
                is_quantile(estimate, numbers, q, 0.002)
                if numbers
                else estimate is None
            )
        frequent_values += [
            (attribute, value, n_values, n)
            for value, n in Counter(values).items()
            if 100 * n >= n_values
        ]
    assert not reference
    assert_same_rows(run(ingest.approx_frequent_values), frequent_values)
