"""DuckDB SQL equivalents of the queries in ``queries.windows``."""

from backglance.queries.common_sql import (
    DICTIONARY_CTES,
    TYPED_CTES,
    grid,
    window_predicate,
    per_label_sql,
    per_point_sql,
)

LABEL_WINDOW_BOUNDS = f"""{TYPED_CTES}
SELECT entity, rawtime, months, label_time, label_time - to_months(months) AS window_start,
    date_diff('second', window_start, label_time) AS span_seconds
FROM points, unnest([1, 2, 4, 6, 18]) AS lengths(months)"""

WINDOW_FACT_PAIRS = f"""{TYPED_CTES}
SELECT p.entity, p.rawtime, value, fact_time, date_diff('second', fact_time, label_time) AS age_seconds
FROM points p LEFT JOIN facts f ON f.entity = p.entity AND attribute = 'plan' AND {window_predicate(2)}"""

FORCE_CATEGORICAL_FEATURES = per_point_sql(
    grid("funds tier", "max count first last", [6], categorical="tier")
)

NULL_REPLACEMENT_NUMBER = f"""
SELECT entity, outcome, loss, rawtime, coalesce(COLUMNS('_2$'), -1)
FROM ({per_label_sql(grid("growth spend", "mean stddev count", [2]))})"""

WINDOW_FLIPS = per_point_sql(grid("tier plan", "num_flips", [8, 2, 1]))

WINDOW_GRADIENT = per_point_sql(grid("funds", "gradient", [24, 18, 12, 3, 2, 1]))

WINDOW_RANK_SLOPE = per_point_sql(grid("funds", "slope", [3, 1]))

DAY_WINDOW_FEATURES = per_point_sql(
    grid("spend", "sum min max stddev", ["720d", "360d", "180d", "90d", "60d", "30d"])
)

TOMBSTONE_FEATURES = per_point_sql(
    grid("plan", "count last", [8], categorical="plan")
    + grid("logins", "count min mean", [8]),
    tables=DICTIONARY_CTES,
    facts="(FROM facts LEFT JOIN described USING (attribute) WHERE value IS DISTINCT FROM tombstone)",
)

CUSTOM_AGGREGATE_FEATURES = per_point_sql(
    grid("channel spend", "range rms count", [6, 1], categorical="channel")
)

WINDOW_GEOMETRIC_MEAN = per_point_sql(grid("growth", "geomean", [18, 6]))

_DECAYED = ", ".join(
    f"coalesce(sum({term} * exp(-ln(2) * age_days / {half_life})), 0) AS spend_{name}_half{half_life}_12"
    for half_life in (7, 30)
    for name, term in (("count", "(value IS NOT NULL)::INT"), ("sum", "value_num"))
)

WINDOW_DECAYED_FEATURES = f"""{TYPED_CTES},
aged AS (
    SELECT p.entity, p.rawtime, value, value_num, (epoch(label_time) - epoch(fact_time)) / 86400 AS age_days
    FROM points p LEFT JOIN facts f ON f.entity = p.entity AND attribute = 'spend' AND {window_predicate(12)})
SELECT entity, rawtime, {_DECAYED} FROM aged GROUP BY ALL"""

_AMPLITUDES = ", ".join(
    f"""coalesce(sqrt(pow(sum(value_num * cos(2 * pi() * j * {k} / 64)), 2)
        + pow(sum(value_num * sin(2 * pi() * j * {k} / 64)), 2)), 0) AS spend_amp_{k}"""
    for k in (0, 1, 2, 9)
)

WINDOW_SPECTRUM_FEATURES = f"""{TYPED_CTES},
binned AS (
    SELECT p.entity, p.rawtime, value_num, floor((epoch(fact_time) - epoch(label_time)) / 86400) + 64 AS j
    FROM points p LEFT JOIN facts f ON f.entity = p.entity AND attribute = 'spend' AND {window_predicate("64d")})
SELECT entity, rawtime, {_AMPLITUDES} FROM binned GROUP BY ALL"""

LONG_FEATURE_TABLE = f"""{TYPED_CTES}
SELECT p.entity, p.rawtime, attribute, months, count(*) AS n_values, count(value_num) AS n_numbers,
    sum(value_num) AS value_sum, min(value_num) AS value_min, max(value_num) AS value_max,
    last(value ORDER BY fact_time, value) AS last_text
FROM (FROM points, unnest([1, 6]) AS lengths(months)) p JOIN facts f
    ON f.entity = p.entity AND fact_time < label_time AND fact_time > label_time - to_months(months)
WHERE value IS NOT NULL
GROUP BY ALL"""

PER_FACT_ROLLING_FEATURES = f"""{TYPED_CTES},
spend AS (FROM facts WHERE attribute = 'spend'),
moments AS (SELECT DISTINCT entity, rawtime, fact_time AS label_time FROM spend)
SELECT m.entity, m.rawtime, count(value) AS spend_count_1, sum(value_num) AS spend_sum_1, max(value_num) AS spend_max_1,
    count(value) FILTER {window_predicate("1d")} AS spend_count_1d, sum(value_num) FILTER {window_predicate("1d")} AS spend_sum_1d,
    max(value_num) FILTER {window_predicate("1d")} AS spend_max_1d
FROM moments m LEFT JOIN spend s ON s.entity = m.entity AND {window_predicate(1)}
GROUP BY ALL"""

_LATEST = ", ".join(
    f"""nullif(last(value ORDER BY fact_time, value) FILTER (attribute = '{name}'), 'NA') AS {name}_latest,
    CASE WHEN {name}_latest IS NOT NULL
        THEN min(date_diff('second', fact_time, label_time)) FILTER (attribute = '{name}') END AS {name}_age_seconds"""
    for name in ("plan", "town", "funds")
)

LATEST_STATE_AT_LABEL = f"""{TYPED_CTES}
SELECT p.entity, p.rawtime, {_LATEST}
FROM points p LEFT JOIN facts f ON f.entity = p.entity AND fact_time < label_time AND value IS NOT NULL
GROUP BY p.entity, p.rawtime"""

WINDOW_CATEGORY_COUNTS = f"""{TYPED_CTES}
SELECT p.entity, p.rawtime, value AS category, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY p.entity, p.rawtime) AS share
FROM points p JOIN facts f ON f.entity = p.entity AND attribute = 'channel' AND value IS NOT NULL AND {window_predicate(6)}
GROUP BY p.entity, p.rawtime, value"""


def _time_weighted_columns(months: int) -> str:
    start = f"greatest(fact_time, label_time - INTERVAL {months} MONTH)"
    end = "least(ends, label_time)"
    seconds = f"CASE WHEN level IS NULL THEN 0 ELSE greatest(epoch({end}) - epoch({start}), 0) END"
    return f"""sum(level * {seconds}) / nullif(sum({seconds}), 0) AS funds_twmean_{months},
        sum({seconds})::BIGINT AS funds_held_seconds_{months}"""


WINDOW_TIME_WEIGHTED_MEAN = f"""{TYPED_CTES},
levels AS (
    SELECT entity, fact_time, max(value_num) AS level,
        lead(fact_time) OVER (PARTITION BY entity ORDER BY fact_time) AS ends
    FROM facts WHERE attribute = 'funds' AND value_num IS NOT NULL GROUP BY entity, fact_time)
SELECT entity, rawtime, {", ".join(map(_time_weighted_columns, [18, 6, 1]))}
FROM points LEFT JOIN levels USING (entity) GROUP BY entity, rawtime"""

PEER_GROUP_FEATURES = f"""{TYPED_CTES},
plans AS (
    SELECT entity, fact_time AS since, nullif(max(value), 'NA') AS plan
    FROM facts WHERE attribute = 'plan' AND value IS NOT NULL GROUP BY ALL),
spending AS MATERIALIZED (
    SELECT f.entity, fact_time, value_num, plan
    FROM (FROM facts WHERE attribute = 'spend') f ASOF LEFT JOIN plans m ON m.entity = f.entity AND since < fact_time),
members AS MATERIALIZED (
    SELECT p.*, plan FROM points p ASOF LEFT JOIN plans m ON m.entity = p.entity AND since < label_time)
SELECT p.entity, rawtime, p.plan, avg(value_num) FILTER (s.entity = p.entity) AS own_mean,
    count(value_num) FILTER (s.entity != p.entity AND s.plan = p.plan) AS peer_count,
    avg(value_num) FILTER (s.entity != p.entity AND s.plan = p.plan) AS peer_mean, own_mean - peer_mean AS excess
FROM members p LEFT JOIN spending s ON {window_predicate(1)} GROUP BY p.entity, rawtime, p.plan"""
