"""DuckDB SQL reference queries for ``queries.jobs``."""

from backglance.queries.common_sql import (
    AGGREGATES,
    DICTIONARY_CTES,
    TYPED_CTES,
    fields,
    grid,
    window_predicate,
    number,
    per_label_sql,
    per_point_sql,
    time,
)

_FILE_COLUMNS = "o.outcome AS _c2, o.loss AS _c3"

FEATURE_JOB_COMMAND_LINE = per_label_sql(
    grid("funds tier", "sum min max stddev", [2, 1]), _FILE_COLUMNS
)

FEATURE_JOB_CONFIG_FILE = per_label_sql(
    grid("funds", "stddev max", [6, 4, 1]), _FILE_COLUMNS
)

FEATURE_JOB_CONFIG_OVERRIDE = per_label_sql(
    grid("funds spend", "sum min max stddev", [18, 6, 2, 1]), _FILE_COLUMNS
)

_DAY_WINDOWS = ["720d", "360d", "180d", "90d", "60d", "30d"]

FEATURE_JOB_DAY_WINDOWS = per_label_sql(
    grid("plan funds", "sum min max stddev", _DAY_WINDOWS, "plan"), _FILE_COLUMNS
)

FEATURE_MATRIX_LIBRARY_CALL = per_label_sql(
    grid(
        "plan spend",
        "min max stddev sum mean skew count first last",
        [6, 1],
        categorical="plan",
    )
)

_RAW_FILES = f"""WITH
fact_fields AS (SELECT {fields("|")} AS f FROM fact_lines WHERE feed = 'pipe'),
facts AS (
    SELECT f[1] AS entity, f[2] AS attribute, f[3] AS value, {number("f[3]")} AS value_num, {time("f[4]")} AS fact_time
    FROM fact_fields),
label_fields AS (SELECT {fields("|")} AS f FROM label_lines WHERE feed = 'pipe' AND trim(line, ' ') != ''),
observed AS (
    SELECT f[1] AS entity, f[3:] AS extras, f[2] AS rawtime, {time("f[2]")} AS label_time
    FROM label_fields WHERE f[:2] IS DISTINCT FROM ['entity', 'time']),
points AS (SELECT DISTINCT entity, label_time FROM observed)"""

FEATURE_JOB_RAW_FILES = per_label_sql(
    grid("funds spend", "count mean", [6, 2]), "o.extras", _RAW_FILES
)

FEATURE_JOB_LEGACY_PARITY = f"""{TYPED_CTES},
inflated AS (
    SELECT o.entity, o.label_time, count(value) AS funds_count_2, min(value) AS funds_min_2, max(value) AS funds_max_2,
        sum(value_num) AS funds_sum_2,
        CASE WHEN count(value_num) = 1 THEN 'NaN'::DOUBLE ELSE stddev_samp(value_num) END AS funds_stddev_2
    FROM observed o LEFT JOIN facts f ON f.entity = o.entity AND attribute = 'funds' AND {window_predicate(2)}
    GROUP BY ALL)
SELECT entity, rawtime, inflated.* EXCLUDE (entity, label_time)
FROM observed JOIN inflated USING (entity, label_time)"""


def _legacy_columns(months: int) -> str:
    funds_filter = f"FILTER (attribute = 'funds' AND {window_predicate(months)})"
    numeric_values = f"(list(value_num) FILTER (attribute = 'funds' AND {window_predicate(months)} AND value_num IS NOT NULL))"
    return f"""count(value) FILTER (attribute = 'plan' AND {window_predicate(months)}) AS plan_count_{months},
        'NULL' AS plan_sum_{months}, 'NULL' AS plan_max_{months}, 'NULL' AS plan_skew_{months},
        count(value) {funds_filter} AS funds_count_{months}, sum(value_num) {funds_filter} AS funds_sum_{months},
        max(value) {funds_filter} AS funds_max_{months},
        CASE WHEN len({numeric_values}) > 0 THEN coalesce({AGGREGATES["skew"].format(numbers=numeric_values)}, 'NaN'::DOUBLE) END
            AS funds_skew_{months}"""


FEATURE_JOB_LEGACY_MODE = f"""{TYPED_CTES},
inflated AS (
    SELECT o.entity, o.label_time, {", ".join(map(_legacy_columns, [6, 4, 1]))}
    FROM observed o LEFT JOIN facts f ON f.entity = o.entity AND attribute IN ('funds', 'plan') AND {window_predicate(6)}
    GROUP BY o.entity, o.label_time)
SELECT entity, {_FILE_COLUMNS}, rawtime, inflated.* EXCLUDE (entity, label_time)
FROM observed o JOIN inflated USING (entity, label_time)"""

_STANDARD = grid("funds", "count min max sum stddev", [2])
_BOTH_VERSIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, m.{name} AS new, l.{name} IS NULL AS was_null,
        {number(f"l.{name}") if aggregate in ("min", "max") else f"l.{name}"} AS old
    FROM legacy l JOIN standard m USING (entity, rawtime)"""
    for name, _, aggregate, _ in _STANDARD
)

LEGACY_SWITCH_REPORT = f"""WITH legacy AS ({FEATURE_JOB_LEGACY_PARITY}), standard AS ({per_point_sql(_STANDARD)})
SELECT feature, count(*) AS n_rows,
    n_rows - count(*) FILTER (abs(old - new) <= 1e-6 * (1 + abs(new)) OR new IS NULL AND was_null) AS n_changed,
    n_changed / n_rows AS changed_share
FROM ({_BOTH_VERSIONS}) GROUP BY feature"""


def _declared_features_sql(aggregates: dict[str, str], points: str = "points") -> str:
    """Build SQL returning one row per point and ``wanted`` row; ``aggregates`` maps expressions to aggregate names."""
    list_columns = {name: name for name in ("texts", "numbers", "days")}
    cases = " ".join(
        f"WHEN '{expr}' THEN {AGGREGATES[name].format(**list_columns)}"
        for expr, name in aggregates.items()
    )
    return f"""
asked AS (SELECT * FROM {points}, wanted WHERE months BETWEEN 1 AND 9999),
windows AS (
    SELECT a.entity, a.rawtime, feature, expression,
        list(value ORDER BY fact_time, value) FILTER (value IS NOT NULL) AS texts,
        list(value_num ORDER BY fact_time, value_num) FILTER (value_num IS NOT NULL) AS numbers,
        list((epoch(fact_time) - epoch(label_time)) / 86400 ORDER BY fact_time) FILTER (value_num IS NOT NULL) AS days
    FROM asked a LEFT JOIN facts f ON f.entity = a.entity AND f.attribute = a.attribute
        AND fact_time < label_time AND fact_time > label_time - to_months(months) AND value IS DISTINCT FROM tombstone
    GROUP BY ALL)
SELECT entity, rawtime, feature, CASE expression {cases} END AS result FROM windows"""


_EXPRESSIONS = {
    name: name for name in ("count", "num_flips", "mean", "min", "max", "gradient")
} | {"std_dev": "stddev"}

_DERIVED = """
    SELECT e.full_name AS feature, b.name AS attribute, b.tombstone, e.expression,
        try_cast(regexp_extract(e.span, '^([0-9]+) months$', 1) AS INTEGER) AS months
    FROM entries e JOIN base b ON b.full_name = e.source
    WHERE e.expression IN ('count', 'num_flips')
        OR b.kind = 'continuous' AND e.expression IN ('mean', 'min', 'max', 'std_dev', 'gradient')"""

_CODED = """
    SELECT full_name AS feature, code.a AS attribute, NULL::VARCHAR AS tombstone, code.e AS expression,
        try_cast(code.m AS INTEGER) AS months
    FROM (
        SELECT full_name, regexp_extract(name, '^(.+)_(count|numflips)_([0-9]+)m$', ['a', 'e', 'm']) AS code
        FROM entries WHERE source IS NULL AND kind IS NULL)"""

_CODES = {"count": "count", "numflips": "num_flips"}

FEATURE_JOB_DICTIONARY = (
    f"{DICTIONARY_CTES}, wanted AS ({_DERIVED}), {_declared_features_sql(_EXPRESSIONS)}"
)

FEATURE_JOB_CODED_NAMES = (
    f"{DICTIONARY_CTES}, wanted AS ({_CODED}), {_declared_features_sql(_CODES)}"
)

_ALL_LABEL_TIMES = "(SELECT DISTINCT entity, rawtime, label_time FROM observed)"

FEATURE_JOB_DICTIONARY_FILE = f"""{DICTIONARY_CTES},
wanted AS (({_DERIVED}) UNION ALL ({_CODED})),
cells AS (WITH {_declared_features_sql(_EXPRESSIONS | _CODES, _ALL_LABEL_TIMES)})
SELECT o.entity, {_FILE_COLUMNS}, o.rawtime, feature, result
FROM observed o JOIN cells c ON c.entity = o.entity AND c.rawtime IS NOT DISTINCT FROM o.rawtime"""
