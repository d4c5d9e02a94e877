"""Shared DuckDB SQL fragments. They are independent of the library code and collect every window's values in full."""

from collections.abc import Iterable, Sequence

# Feature column spec: (name, attribute, aggregate, window).
Column = tuple[str, str, str, int | str]


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast}) THEN {cast} END"


def time(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    matches_pattern = (
        f"regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')"
    )
    return f"CASE WHEN {matches_pattern} THEN try_cast({expr} AS TIMESTAMP) END"


TYPED_CTES = f"""WITH RECURSIVE
log AS (
    SELECT nullif(entity, '') AS entity, nullif(attribute, '') AS attribute, nullif(value, '') AS value,
        {number("value")} AS value_num, rawtime, {time("rawtime")} AS fact_time, landed_at
    FROM fact_log),
facts AS (SELECT * FROM log WHERE entity IS NOT NULL AND attribute IS NOT NULL AND fact_time IS NOT NULL),
observed AS (
    SELECT nullif(entity, '') AS entity, nullif(outcome, '') AS outcome, nullif(loss, '') AS loss,
        nullif(rawtime, '') AS rawtime, {time("rawtime")} AS label_time, landed_at
    FROM label_rows),
points AS (
    SELECT entity, rawtime, label_time, max(CASE outcome WHEN '1' THEN 1 WHEN '0' THEN 0 END) AS outcome
    FROM observed WHERE entity IS NOT NULL AND label_time IS NOT NULL GROUP BY ALL)"""

_CENTRED = "list_transform({numbers}, lambda x: x - list_avg({numbers}))"
_VARIES = "list_min({numbers}) < list_max({numbers})"
_SUM_OF_SQUARES = "(list_var_pop({numbers}) * len({numbers}))"

# SQL templates over a window's lists: texts is sorted by (time, text); numbers and days are sorted by (time, number).
AGGREGATES = {
    "count": "coalesce(len({texts}), 0)",
    "min": "list_min({numbers})",
    "max": "list_max({numbers})",
    "sum": "list_sum({numbers})",
    "mean": "list_avg({numbers})",
    "stddev": "list_stddev_samp({numbers})",
    "skew": f"CASE WHEN {_VARIES} THEN list_avg(list_transform({_CENTRED}, lambda d: d * d * d))"
    " / pow(list_var_pop({numbers}), 1.5) END",
    "first": "{numbers}[1]",
    "last": "{numbers}[-1]",
    "first_text": "{texts}[1]",
    "last_text": "{texts}[-1]",
    "not_applicable": "'NULL'",
    "num_flips": "coalesce(len(list_filter(list_zip({texts}, {texts}[2:]), lambda p: p[1] != p[2])), 0)",
    "gradient": "CASE WHEN list_min({days}) < list_max({days}) THEN list_dot_product("
    + _CENTRED
    + ", list_transform({days}, lambda d: d - {days}[1])) / (list_var_pop({days}) * len({days})) END",
    "slope": f"CASE WHEN {_VARIES} THEN list_sum(list_transform(list_sort({_CENTRED}), lambda d, i: d * i))"
    f" / {_SUM_OF_SQUARES} END",
    "geomean": """CASE WHEN len({numbers}) = 1 THEN {numbers}[1] WHEN list_contains({numbers}, 0) THEN 0
        WHEN len(list_filter({numbers}, lambda x: x < 0)) % 2 = 1 THEN 'NaN'::DOUBLE
        ELSE exp(list_avg(list_transform({numbers}, lambda x: ln(nullif(abs(x), 0))))) END""",
    "range": "list_max({numbers}) - list_min({numbers})",
    "rms": "sqrt(list_avg(list_transform({numbers}, lambda x: x * x)))",
}


def window_predicate(window: int | str) -> str:
    """Build the SQL predicate for a lookback window, given in months or, with a ``d`` suffix, in days."""
    interval = f"{window[:-1]} DAY" if isinstance(window, str) else f"{window} MONTH"
    return f"(fact_time > label_time - INTERVAL {interval} AND fact_time < label_time)"


def grid(
    attributes: str,
    aggregates: str,
    windows: Iterable[int | str],
    categorical: str = "",
) -> list[Column]:
    """Build column specs in input order by window, attribute and aggregate. String lists are space-separated."""

    def resolve_aggregate(attribute: str, aggregate: str) -> str:
        if attribute not in categorical.split() or aggregate in ("count", "num_flips"):
            return aggregate
        return (
            f"{aggregate}_text" if aggregate in ("first", "last") else "not_applicable"
        )

    return [
        (
            f"{attribute}_{aggregate}_{window}",
            attribute,
            resolve_aggregate(attribute, aggregate),
            window,
        )
        for window in windows
        for attribute in attributes.split()
        for aggregate in aggregates.split()
    ]


def with_matrix_cte(
    columns: Sequence[Column],
    tables: str = TYPED_CTES,
    facts: str = "facts",
    counts_if: str = "true",
) -> str:
    """Append a ``matrix`` CTE that adds the feature columns to every row of ``points``."""
    list_exprs, feature_exprs = {}, []
    for name, attribute, aggregate, window in columns:
        predicate = f"attribute = '{attribute}' AND {window_predicate(window)}"
        aliases = {
            kind: f"{kind}_{attribute}_{window}"
            for kind in ("texts", "numbers", "days")
        }
        for kind, value_expr, sort_key in (
            ("texts", "value", "value"),
            ("numbers", "value_num", "value_num"),
            ("days", "(epoch(fact_time) - epoch(label_time)) / 86400", "value_num"),
        ):
            if f"{{{kind}}}" in AGGREGATES[aggregate]:
                list_expr = f"list({value_expr} ORDER BY fact_time, {sort_key})"
                list_exprs[aliases[kind]] = (
                    f"{list_expr} FILTER ({predicate} AND {sort_key} IS NOT NULL)"
                )
        feature_exprs.append(f"{AGGREGATES[aggregate].format(**aliases)} AS {name}")
    attributes = ", ".join(
        dict.fromkeys(f"'{attribute}'" for _, attribute, _, _ in columns)
    )
    return f"""{tables},
windows AS (
    SELECT p.*, {", ".join(f"{list_expr} AS {name}" for name, list_expr in list_exprs.items())}
    FROM points p LEFT JOIN (SELECT * FROM {facts} WHERE attribute IN ({attributes})) f
        ON f.entity = p.entity AND fact_time < label_time AND {counts_if}
    GROUP BY ALL),
matrix AS (SELECT * EXCLUDE ({", ".join(list_exprs)}), {", ".join(feature_exprs)} FROM windows)"""


def column_list(columns: Sequence[Column]) -> str:
    return ", ".join(name for name, *_ in columns)


def per_point_sql(columns: Sequence[Column], **options: str) -> str:
    return f"{with_matrix_cte(columns, **options)} SELECT entity, rawtime, {column_list(columns)} FROM matrix"


def per_label_sql(
    columns: Sequence[Column],
    label_columns: str = "o.outcome, o.loss",
    tables: str = TYPED_CTES,
) -> str:
    """Build a query with one row per ``observed`` row that has an entity. Invalid times get empty-window defaults."""
    defaults = {"count": "0", "not_applicable": "'NULL'"}
    features = ", ".join(
        f"coalesce({name}, {defaults.get(agg, 'NULL')}) AS {name}"
        for name, _, agg, _ in columns
    )
    return f"""{with_matrix_cte(columns, tables)}
SELECT o.entity, {label_columns}, o.rawtime, {features}
FROM observed o LEFT JOIN matrix m ON m.entity = o.entity AND m.label_time = o.label_time
WHERE o.entity IS NOT NULL"""


def fields(delimiter: str) -> str:
    """Build SQL that splits ``line`` into fields. Empty fields become null; malformed quoting gives a null result."""
    pattern = f'("[^"]*"|[^"{delimiter}][^{delimiter}]*|)[{delimiter}]'
    return f"""CASE WHEN regexp_full_match(line || '{delimiter}', '({pattern})+') THEN list_transform(
        regexp_extract_all(line || '{delimiter}', '{pattern}', 1),
        lambda f: nullif(CASE WHEN starts_with(f, '"') THEN trim(f, '"') ELSE f END, '')) END"""


def _setting_sql(key: str) -> str:
    return f"nullif(substr(list_filter(parts[2:], lambda p: starts_with(p, '{key}='))[-1], {len(key) + 2}), '')"


DICTIONARY_CTES = f"""{TYPED_CTES},
entries AS (
    SELECT line_no, parts[1] AS full_name, substr(parts[1], strpos(parts[1], ':') + 1) AS name,
        {_setting_sql("source")} AS source, {_setting_sql("type")} AS kind, {_setting_sql("window")} AS span,
        {_setting_sql("expression")} AS expression, {_setting_sql("encoding")} AS encoding, {_setting_sql("tombstone")} AS tombstone
    FROM (SELECT line_no, string_split(line, '|') AS parts FROM dictionary_lines)
    WHERE contains(parts[1], ':')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY parts[1])),
base AS (SELECT * FROM entries WHERE source IS NULL AND kind IN ('continuous', 'categorical')),
described AS (
    SELECT name AS attribute, encoding, tombstone FROM base QUALIFY line_no = max(line_no) OVER (PARTITION BY name))"""
