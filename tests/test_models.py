"""Tests for models, using a synthetic population whose outcome depends on ``risk`` but not ``noise``."""

import json
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pytest

from backglance import FeaturePlan
from backglance.jobs.backfill import month_starts
from backglance.models.forecast import forecast_levels
from backglance.models.selection import forward_select_features
from backglance.models.structure import (
    principal_components,
    rank_anomalies,
    assign_segments,
)
from backglance.sources.storage import create_small_dataframe
from tests.support import assert_same_rows, create_facts_df, collect_rows

SIZE = 900
START = datetime(2023, 1, 1)
VALIDATION_START = START + timedelta(days=300)
CUTOFF = START + timedelta(days=600)
PLAN = FeaturePlan.grid("noise:double,risk:double", "mean", [1])
OUTCOME_SCHEMA = "entity string, label_time timestamp_ntz, outcome int, loss double"


def signed_log(x):
    return np.sign(x) * np.log1p(np.abs(x))


@pytest.fixture(scope="module")
def people(spark):
    """Generate entity ``i`` labeled on day ``i``, plus two entities without facts, one of which has no outcome."""
    rng = np.random.default_rng(8)
    raw = rng.normal(0, 4, (SIZE, 2)) + [0, 9]
    x = signed_log(raw)
    y = (rng.random(SIZE) < 1 / (1 + np.exp(1 - 1.5 * x[:, 0]))).astype(int)
    loss = y * np.exp(3 + 0.5 * x[:, 0] + rng.normal(0, 0.3, SIZE))
    facts = [
        (str(i), name, repr(float(raw[i, j])), str(START + timedelta(days=i - 1)))
        for i in range(SIZE)
        for j, name in enumerate(["risk", "noise"])
    ]
    facts += [
        ("0", "risk", "n/a", str(START - timedelta(days=2))),
        ("0", "memo", "hi", None),
    ]
    outcomes = [
        (str(i), START + timedelta(days=i), int(y[i]), float(loss[i]))
        for i in range(SIZE)
    ]
    incomplete = [("no facts", START, 1, 5.0), ("nothing", CUTOFF, None, None)]
    return SimpleNamespace(
        x=x,
        y=y,
        loss=loss,
        facts=create_facts_df(spark, facts),
        complete=create_small_dataframe(spark, outcomes, OUTCOME_SCHEMA),
        outcomes=create_small_dataframe(spark, outcomes + incomplete, OUTCOME_SCHEMA),
    )


def with_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def test_forward_selection_prefers_signal_and_handles_duplicate_and_constant_features(
    people,
):
    risk_counts = signed_log(np.array([2] + [1] * (SIZE - 1)))

    def r2(n_columns):
        design = with_intercept(np.column_stack([people.x, risk_counts])[:, :n_columns])
        return float(
            1
            - np.var(people.y - design @ np.linalg.lstsq(design, people.y)[0])
            / np.var(people.y)
        )

    plan = FeaturePlan.grid("noise:double,risk:double", "mean,max,count", [1])
    expected = [
        (1, "risk_max_1", r2(1)),
        (2, "noise_max_1", r2(2)),
        (3, "risk_count_1", r2(3)),
    ]
    expected += [
        (4, "noise_count_1", r2(3)),
        (5, "noise_mean_1", r2(3)),
        (6, "risk_mean_1", r2(3)),
    ]
    assert_same_rows(
        collect_rows(
            forward_select_features(people.complete, people.facts, plan, steps=7)
        ),
        expected,
    )


def test_principal_component_loadings_and_scores(spark, people, tmp_path):
    _, singular_values, vectors = np.linalg.svd(
        people.x - people.x.mean(axis=0), full_matrices=False
    )
    vectors *= np.sign(vectors[range(2), np.abs(vectors).argmax(axis=1)])[:, None]
    variances = singular_values**2 / (SIZE - 1)
    expected = [
        (c + 1, name, vectors[c, j], variances[c], variances[c] / variances.sum())
        for c in range(2)
        for j, name in enumerate(PLAN.names)
    ]
    loadings = principal_components(
        people.complete, people.facts, PLAN, 2, f"{tmp_path}/scores"
    )
    assert_same_rows(collect_rows(loadings), expected)
    scores = np.array(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/scores").select(
                "component_1", "component_2"
            )
        )
    )
    assert np.cov(scores.T) == pytest.approx(np.diag(variances), abs=1e-9)
    assert principal_components(
        people.complete, people.facts.limit(0), PLAN, 2, f"{tmp_path}/alike"
    ).isEmpty()


def test_anomalies_are_ranked_by_mahalanobis_distance(people):
    centered = people.x - people.x.mean(axis=0)
    contributions = centered * (centered @ np.linalg.inv(np.cov(people.x.T, bias=True)))
    order = np.argsort(-contributions.sum(axis=1))
    expected = [
        (
            rank,
            str(i),
            contributions[i].sum() ** 0.5,
            PLAN.names[contributions[i].argmax()],
        )
        for rank, i in enumerate(order, start=1)
    ]
    ranked_df = rank_anomalies(people.complete, people.facts, PLAN, shrinkage=0)
    assert_same_rows(collect_rows(ranked_df.drop("label_time")), expected)


def test_segments_recover_well_separated_clusters(spark):
    df = spark.range(200).selectExpr(
        "id % 4 as truth", "id % 4 * 10 + sin(id) as a", "cos(id) as b"
    )
    pairs = collect_rows(
        assign_segments(df, ["a", "b"], 4).select("truth", "segment").distinct()
    )
    assert sorted(segment for _, segment in pairs) == [0, 1, 2, 3]
    assert assign_segments(df.filter("false"), ["a", "b"], 4).isEmpty()


def test_forecasts_beat_naive_baseline_without_target_leakage(spark):
    rng = np.random.default_rng(9)
    rows = [
        (
            str(entity),
            "spend",
            repr(float(np.exp(level + rng.normal()))),
            f"{month} 00:00:00",
        )
        for entity, level in enumerate(rng.normal(5, 1, 150))
        for month in month_starts(date(2023, 1, 1), date(2024, 8, 1))
    ]
    rows += [
        ("gone", "spend", "5", "2023-12-31 23:59:59"),
        ("stuck", "spend", "5", "2099-01-01 00:00:00"),
    ]
    forecasts = collect_rows(
        forecast_levels(create_facts_df(spark, rows), date(2024, 7, 1), 2)
    )
    actual, previous, forecast = np.array([row[2:] for row in forecasts]).T
    assert len(forecasts) == 300
    assert np.mean((forecast - actual) ** 2) < 0.8 * np.mean((previous - actual) ** 2)

    facts_before_august = create_facts_df(
        spark, [row for row in rows if row[3] < "2024-08"]
    )
    holdout_forecasts = forecast_levels(facts_before_august, date(2024, 7, 1), 2).drop(
        "actual"
    )
    assert_same_rows(
        collect_rows(holdout_forecasts), [(*row[:2], *row[3:]) for row in forecasts]
    )

    historical_rows = [
        (f"old {entity}", "spend", "1e6", "2015-03-01 00:00:00") for entity in range(50)
    ]
    forecasts_with_history = forecast_levels(
        create_facts_df(spark, rows + historical_rows), date(2024, 7, 1), 2
    )
    assert sorted(
        row[4] for row in collect_rows(forecasts_with_history)
    ) != pytest.approx(sorted(forecast))
