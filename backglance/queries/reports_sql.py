"""DuckDB SQL reference queries for ``queries.reports``."""

from backglance.queries.common_sql import (
    TYPED_CTES,
    Column,
    grid,
    window_predicate,
    column_list,
    with_matrix_cte,
)

ARRIVAL_LEAKAGE_AUDIT = f"""{TYPED_CTES}
SELECT p.entity, p.rawtime, count(value) AS full_count, count(value) FILTER (landed_at < label_time) AS known_count,
    sum(value_num) AS full_sum, sum(value_num) FILTER (landed_at < label_time) AS known_sum,
    full_count != known_count AS differs
FROM points p LEFT JOIN facts f ON f.entity = p.entity AND attribute = 'spend' AND {window_predicate(1)}
GROUP BY p.entity, p.rawtime"""


def _with_windows_cte(months: list[int]) -> str:
    return f"""{TYPED_CTES},
wanted AS (FROM (SELECT DISTINCT attribute FROM facts), unnest({months}) AS lengths(months)),
windows AS (
    SELECT a.entity, label_time, outcome, a.attribute, months, count(value) AS n, min(value_num) AS least_number,
        max(value_num) AS greatest_number
    FROM (FROM wanted LEFT JOIN points ON true) a LEFT JOIN facts f ON f.entity = a.entity AND f.attribute = a.attribute
        AND fact_time < label_time AND fact_time > label_time - to_months(months)
    GROUP BY ALL)"""


def _with_cells_cte(columns: list[Column]) -> str:
    return f"""{with_matrix_cte(columns)},
cells AS (FROM matrix UNPIVOT INCLUDE NULLS (x FOR feature IN ({column_list(columns)})))"""


FEATURE_COVERAGE_REPORT = f"""{_with_windows_cte([1, 2, 4, 8, 12, 18, 24])}
SELECT attribute, months, count(entity) AS n_points, count(*) FILTER (n > 0) AS n_covered,
    sum(n)::BIGINT AS total_values, max(n) AS max_values, n_covered / nullif(n_points, 0) AS coverage
FROM windows GROUP BY attribute, months"""

FEATURE_DRIFT_REPORT = f"""{_with_cells_cte(grid("spend funds tier", "mean", [3]))},
overall AS (SELECT feature, avg(x) AS mean, stddev_samp(x) AS deviation FROM cells GROUP BY feature)
SELECT feature, rawtime[:7] AS label_month, count(*) AS n_points, count(x) AS n_filled, avg(x) AS month_mean,
    (avg(x) - mean) / nullif(deviation, 0) AS shift
FROM cells JOIN overall USING (feature) GROUP BY feature, label_month, mean, deviation"""

FEATURE_OUTCOME_CORRELATION = f"""{_with_windows_cte([1, 6])},
cells AS (
    SELECT attribute, months, outcome, unnest(['count', 'min', 'max']) AS agg,
        unnest([n, least_number, greatest_number]) + 0 * outcome AS x
    FROM windows)
SELECT attribute, agg, months, count(x) AS n,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT outcome) FILTER (x IS NOT NULL) > 1
        THEN corr(x, outcome) END AS correlation
FROM cells GROUP BY ALL"""

FEATURE_PAIR_CORRELATION = f"""{_with_cells_cte(grid("spend funds tier", "count mean", [1, 2, 6]))}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n,
    CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1 AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
        THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.entity = b.entity AND a.label_time = b.label_time AND a.feature < b.feature
GROUP BY ALL"""

HEAVIEST_ENTITIES = f"""{TYPED_CTES},
weights AS (
    SELECT p.entity, count(DISTINCT label_time) AS n_points, count(fact_time) // n_points AS n_facts,
        count(*) FILTER {window_predicate(18)} AS n_pairs
    FROM points p LEFT JOIN facts f ON f.entity = p.entity GROUP BY p.entity)
SELECT row_number() OVER (ORDER BY n_pairs DESC, entity)::INTEGER AS place, * FROM weights QUALIFY place <= 100"""
