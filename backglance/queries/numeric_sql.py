"""DuckDB SQL reference queries for ``queries.numeric``."""

from backglance.queries.common_sql import TYPED_CTES

SERIES_GEOMETRIC_MEAN = f"""{TYPED_CTES}
SELECT entity, attribute, count(*) AS n,
    CASE WHEN n = 1 THEN min(value_num) WHEN bool_or(value_num = 0) THEN 0
        WHEN product(sign(value_num)) < 0 THEN 'NaN'::DOUBLE
        ELSE exp(avg(ln(nullif(abs(value_num), 0)))) END AS geo_mean
FROM facts WHERE value_num IS NOT NULL GROUP BY entity, attribute"""


def _rank_regression(keys: str, extra_columns: str = "") -> str:
    return f"""{TYPED_CTES},
ranked AS (
    SELECT {keys}, value_num AS x, row_number() OVER (PARTITION BY {keys} ORDER BY value_num) - 1 AS y,
        min(value_num) OVER series < max(value_num) OVER series AS varies
    FROM facts WHERE value_num IS NOT NULL WINDOW series AS (PARTITION BY {keys}))
SELECT {keys}, count(*) AS n, regr_slope(y, x) FILTER (varies) AS slope,
    regr_intercept(y, x) FILTER (varies) AS intercept, regr_r2(y, x) FILTER (varies) AS r2 {extra_columns}
FROM ranked GROUP BY {keys}"""


SERIES_RANK_REGRESSION = _rank_regression("entity, attribute")

ATTRIBUTE_RANK_REGRESSION = _rank_regression("attribute")

_ERRORS = """,
    CASE WHEN n > 2 THEN abs(1 - r2) * regr_syy(y, x) / (n - 2) END AS mean_square_error,
    sqrt(mean_square_error / regr_sxx(y, x)) AS slope_error, slope_error * sqrt(avg(x * x)) AS intercept_error"""

RANK_REGRESSION_ERRORS = f"""
SELECT * FROM ({_rank_regression("entity, attribute", _ERRORS)}) WHERE attribute IN ('spend', 'funds')"""
