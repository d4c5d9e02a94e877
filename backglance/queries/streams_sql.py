"""DuckDB SQL reference queries that compute the final results of ``queries.streams`` in a single batch."""

from backglance.queries.common_sql import TYPED_CTES, grid, per_label_sql, per_point_sql

STREAM_FACT_INGEST = f"{TYPED_CTES} SELECT DISTINCT entity, attribute, value, value_num, fact_time FROM facts"

STREAM_FACTS_TO_FEATURES = per_point_sql(grid("spend", "count sum stddev last", [2]))

STREAM_LABELS_TO_FEATURES = per_label_sql(
    grid("funds", "mean min", [6])
    + grid("channel", "count last", [6], categorical="channel")
)

STREAM_FACTS_AND_LABELS = per_point_sql(
    grid("spend", "count sum max", [1]),
    counts_if="landed_at <= label_time + INTERVAL 7 DAY",
)

STREAM_LATEST_STATE = f"""{TYPED_CTES}
SELECT entity, attribute, value, fact_time FROM facts WHERE value IS NOT NULL AND fact_time <= landed_at
QUALIFY row_number() OVER (PARTITION BY entity, attribute ORDER BY fact_time DESC, value DESC) = 1 AND value != 'NA'"""

STREAM_MONTHLY_CLOSE = f"""{TYPED_CTES},
numbers AS (
    SELECT *, landed_at < date_trunc('month', fact_time) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS on_time
    FROM facts WHERE attribute IN ('spend', 'funds') AND value_num IS NOT NULL)
SELECT entity, attribute, rawtime[:7] AS fact_month, count(*) FILTER (on_time) AS n_on_time,
    count(*) FILTER (NOT on_time) AS n_late, sum(value_num) FILTER (on_time) AS value_sum,
    min(value_num) FILTER (on_time) AS value_min, max(value_num) FILTER (on_time) AS value_max
FROM numbers GROUP BY ALL"""

STREAM_FLIP_COUNTS = f"""{TYPED_CTES},
steps AS (
    SELECT *, value != lag(value) OVER (PARTITION BY entity, attribute ORDER BY fact_time, value) AS flipped
    FROM facts WHERE attribute IN ('plan', 'tier') AND value IS NOT NULL)
SELECT entity, attribute, count(*) AS n_values, count(*) FILTER (flipped) AS num_flips,
    last(value ORDER BY fact_time, value) AS last_text
FROM steps GROUP BY ALL"""
