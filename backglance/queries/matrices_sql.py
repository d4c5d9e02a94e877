"""DuckDB SQL reference queries for ``queries.matrices``."""

from backglance.queries.common_sql import (
    AGGREGATES,
    TYPED_CTES,
    grid,
    window_predicate,
    column_list,
    per_label_sql,
    per_point_sql,
    with_matrix_cte,
)
from backglance.queries.ingest_sql import SNAPSHOT_MELT

SORTED_MATRIX_EXPORT = f"""
SELECT row_number() OVER (ORDER BY rawtime, entity) AS row_no, * FROM ({per_point_sql(grid("logins", "count max", [1]))})"""

_CELLS = ", ".join(
    f"{{'name': '{name}', 'cell': ({AGGREGATES[name].format(texts='texts', numbers='numbers')})::DOUBLE}}"
    for name in (
        "min",
        "max",
        "stddev",
        "sum",
        "mean",
        "skew",
        "count",
        "first",
        "last",
    )
)

WIDE_MATRIX_BUILD = f"""{TYPED_CTES},
wanted AS (
    FROM unnest(['spend', 'funds', 'tier', 'growth', 'logins'] || [printf('gauge_%02d', i) FOR i IN range(1, 25)])
        AS listed(attribute), unnest([1, 2, 6, 18]) AS lengths(months)),
windows AS (
    SELECT a.entity, label_time, a.attribute, months, list(value) FILTER (value IS NOT NULL) AS texts,
        list(value_num ORDER BY fact_time, value_num) FILTER (value_num IS NOT NULL) AS numbers
    FROM (FROM points, wanted) a LEFT JOIN facts f ON f.entity = a.entity AND f.attribute = a.attribute
        AND fact_time < label_time AND fact_time > label_time - to_months(months)
    GROUP BY ALL),
cells AS (SELECT attribute, months, unnest([{_CELLS}], recursive := true) FROM windows)
SELECT concat_ws('_', attribute, name, months) AS column_name, count(cell) AS n_filled,
    min(cell) AS cell_min, max(cell) AS cell_max, avg(cell) AS cell_mean
FROM cells GROUP BY ALL"""

_SNAPSHOT_FEATURES = ", ".join(
    f"{aggregate} FILTER (attribute = '{attribute}' AND {window_predicate(months)} AND {column} IS NOT NULL) "
    f"AS {attribute}_{name}_{months}"
    for months in (6, 1)
    for attribute in ("funds", "spend")
    for name, aggregate, column in (
        ("count", "count(*)", "value"),
        ("mean", "avg(value_num)", "value_num"),
        ("last", "last(value_num ORDER BY fact_time, value_num)", "value_num"),
    )
)

SCORING_SNAPSHOT = f"""{TYPED_CTES}
SELECT entity, {_SNAPSHOT_FEATURES}
FROM (SELECT *, TIMESTAMP '2025-01-01' AS label_time FROM facts) WHERE fact_time < label_time GROUP BY entity"""

_BACKFILL_FEATURES = ", ".join(
    f"""count(value) FILTER (attribute = 'spend' AND {window_predicate(months)}) AS spend_count_{months},
    sum(value_num) FILTER (attribute = 'spend' AND {window_predicate(months)}) AS spend_sum_{months},
    max(value_num) FILTER (attribute = 'funds' AND {window_predicate(months)}) AS funds_max_{months}"""
    for months in (12, 1)
)

MONTHLY_BACKFILL = f"""{TYPED_CTES}
SELECT entity, label_time::DATE AS as_of, {_BACKFILL_FEATURES}
FROM facts JOIN generate_series(TIMESTAMP '2022-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS starts(label_time)
    ON fact_time < label_time
GROUP BY entity, label_time"""

SNAPSHOT_FEATURE_MATRIX = per_point_sql(
    grid("debt", "count mean", [6])
    + grid("overdue_days", "max", [6])
    + grid("frozen product", "last", [6], categorical="frozen product")
    + grid("spend", "sum", [6]),
    facts=f"""(SELECT *, coalesce(value_text, value_num::VARCHAR) AS value FROM ({SNAPSHOT_MELT})
        UNION ALL BY NAME FROM facts WHERE attribute = 'spend')""",
)

_ORDER_COLUMNS = grid(
    "orderstatus totalprice", "count mean last", [18, 4], categorical="orderstatus"
)
_ORDERS = """WITH
points AS (
    SELECT o_orderkey, o_custkey AS entity, o_orderdate AS label_time FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
facts AS (
    SELECT o_custkey AS entity, o_orderdate AS fact_time, 'totalprice' AS attribute, o_totalprice::VARCHAR AS value,
        o_totalprice AS value_num
    FROM orders WHERE isfinite(o_totalprice)
    UNION ALL SELECT o_custkey, o_orderdate, 'orderstatus', nullif(o_orderstatus, ''), NULL FROM orders)"""

ORDERS_FEATURE_MATRIX = f"""{with_matrix_cte(_ORDER_COLUMNS, _ORDERS)}
SELECT o_orderkey, entity AS o_custkey, label_time AS o_orderdate, {column_list(_ORDER_COLUMNS)} FROM matrix"""

_EVENT_COLUMNS = grid("purchase error click", "count sum", ["7d", "1d"])
_EVENTS = """WITH
points AS (
    SELECT DISTINCT user_id AS entity, ts AS label_time FROM events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL),
facts AS (
    SELECT user_id AS entity, ts AS fact_time, event_type AS attribute, value, value AS value_num
    FROM events WHERE isfinite(value))"""

EVENTS_FEATURE_MATRIX = f"""{with_matrix_cte(_EVENT_COLUMNS, _EVENTS)}
SELECT entity AS user_id, label_time AS ts, {column_list(_EVENT_COLUMNS)} FROM matrix"""

MATRIX_INCREMENTAL_REFRESH = f"""{with_matrix_cte(grid("spend", "count sum max", [6]))}
SELECT entity, rawtime, spend_count_6, spend_sum_6, spend_max_6,
    CASE WHEN NOT EXISTS (
            FROM observed o WHERE o.entity = m.entity AND o.rawtime = m.rawtime AND landed_at < '2024-07-01')
        THEN 'inserted'
        WHEN EXISTS (
            FROM facts f WHERE f.entity = m.entity AND attribute = 'spend' AND value IS NOT NULL
                AND landed_at >= '2024-07-01' AND {window_predicate(6)})
        THEN 'updated' ELSE 'kept' END AS row_state
FROM matrix m"""

MATRIX_ADD_FEATURES = per_label_sql(grid("spend funds", "min max", [12, 1]))

AS_KNOWN_FEATURE_MATRIX = per_point_sql(
    grid("funds spend", "count mean max last", [3, 1]),
    counts_if="landed_at < label_time",
)

_CORRECTED = f"""{TYPED_CTES},
winners AS (
    SELECT * FROM facts
    QUALIFY row_number() OVER (PARTITION BY entity, attribute, fact_time ORDER BY landed_at DESC, value DESC) = 1
        AND value != 'NA')"""

CORRECTED_FACT_FEATURES = per_point_sql(
    grid("funds spend", "count sum max last", [6, 1]),
    tables=_CORRECTED,
    facts="winners",
)

_SUPERSEDED = f"""{TYPED_CTES},
sent AS (SELECT DISTINCT * FROM facts),
overruled AS (
    SELECT s.*, min(r.landed_at) AS overruled_at
    FROM sent s LEFT JOIN sent r ON r.entity = s.entity AND r.attribute = s.attribute AND r.fact_time = s.fact_time
        AND (r.landed_at, coalesce(r.value, '')) > (s.landed_at, coalesce(s.value, ''))
    WHERE s.value != 'NA' GROUP BY ALL)"""

AS_KNOWN_CORRECTED_FEATURES = per_point_sql(
    grid("funds spend", "count sum max last", [6, 1]),
    tables=_SUPERSEDED,
    facts="overruled",
    counts_if="landed_at < label_time AND coalesce(overruled_at, 'infinity') >= label_time",
)
