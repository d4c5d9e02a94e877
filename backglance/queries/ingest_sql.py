"""DuckDB SQL reference queries for ``queries.ingest``."""

from backglance.queries.common_sql import (
    DICTIONARY_CTES,
    TYPED_CTES,
    fields,
    number,
    time,
)

_INTEGER_VALUE = "CASE WHEN regexp_full_match(value, ' *[+-]?[0-9]+ *') THEN try_cast(value AS BIGINT) END"
_ARCHIVE_TIME = time("(f[4] || ' 00:00:00')")

PREPROCESS_FACTS = f"""{TYPED_CTES}
SELECT entity, attribute, value, value_num, epoch(fact_time)::BIGINT AS epoch_seconds FROM log"""

FACT_FILE_INGEST = f"""
SELECT file_id, line_no, f[1] AS entity, f[2] AS attribute, f[3] AS value, {number("f[3]")} AS value_num,
    {time("f[4]")} AS fact_time
FROM (SELECT *, {fields("|")} AS f FROM fact_lines WHERE feed = 'pipe')
WHERE entity IS NOT NULL AND attribute IS NOT NULL AND fact_time IS NOT NULL"""

FACT_FILE_AUDIT = f"""
SELECT file_id,
    CASE WHEN feed NOT IN ('pipe', 'comma') THEN 'unknown_feed'
        WHEN line IS NULL OR trim(line, ' ') = '' THEN 'blank'
        WHEN f IS NULL THEN 'bad_quote'
        WHEN f[:4] IS NOT DISTINCT FROM ['entity', 'attribute', 'value', 'time'] THEN 'header'
        WHEN len(f) < 4 THEN 'short'
        WHEN f[1] IS NULL THEN 'no_entity'
        WHEN f[2] IS NULL THEN 'no_attribute'
        WHEN (CASE feed WHEN 'pipe' THEN {time("f[4]")} ELSE {_ARCHIVE_TIME} END) IS NULL THEN 'bad_time'
        ELSE 'ok' END AS verdict,
    count(*) AS n_lines, min(line_no) AS first_line_no
FROM (SELECT *, CASE feed WHEN 'pipe' THEN {fields("|")} ELSE {fields(",")} END AS f FROM fact_lines)
GROUP BY ALL"""

LABEL_FILE_INGEST = f"""WITH
split AS (
    SELECT *, CASE WHEN feed = 'pipe' THEN {fields("|")} WHEN NOT contains(line, ':') THEN [line]
        ELSE [nullif(split_part(line, ':', 1), ''), substr(line, strpos(line, ':') + 1)] END AS f
    FROM label_lines),
judged AS (
    SELECT *, CASE WHEN feed NOT IN ('pipe', 'colon') THEN 'unknown_feed'
        WHEN line IS NULL OR trim(line, ' ') = '' THEN 'blank'
        WHEN f IS NULL THEN 'bad_quote'
        WHEN feed = 'pipe' AND f[1] = 'entity' AND f[2] = 'time' OR feed = 'colon' AND line = 'id' THEN 'header'
        WHEN len(f) < 2 THEN 'short'
        WHEN f[1] IS NULL THEN 'no_entity'
        WHEN {time("f[2]")} IS NULL THEN 'bad_time'
        ELSE 'ok' END AS verdict
    FROM split)
SELECT file_id, line_no, verdict, kept[1] AS entity, kept[2]::TIMESTAMP AS label_time, kept[3:] AS extras
FROM (SELECT *, CASE verdict WHEN 'ok' THEN f END AS kept FROM judged)"""

ARCHIVE_FACT_CONVERSION = f"""
SELECT file_id, line_no,
    array_to_string(
        list_transform(f[:4], lambda x: CASE WHEN contains(x, '|') THEN '"' || x || '"' ELSE coalesce(x, '') END), '|'
    ) || ' 00:00:00' AS converted
FROM (SELECT *, {fields(",")} AS f FROM fact_lines WHERE feed = 'comma')
WHERE f[1] IS NOT NULL AND f[2] IS NOT NULL AND {_ARCHIVE_TIME} IS NOT NULL
    AND len(list_filter(f[:4], lambda x: contains(x, '|') AND contains(x, '"'))) = 0"""

FACT_STORE_UPSERT = f"""{TYPED_CTES}
SELECT entity, attribute, rawtime, value, landed_at FROM facts
QUALIFY row_number() OVER (PARTITION BY entity, attribute, rawtime ORDER BY landed_at DESC, value DESC NULLS LAST) = 1
    AND value IS DISTINCT FROM 'NA'"""

ATTRIBUTE_TYPE_SCAN = f"""{TYPED_CTES},
classed AS (
    SELECT attribute, {_INTEGER_VALUE} AS whole,
        CASE WHEN value IS NULL THEN 'null' WHEN lower(value) IN ('true', 'false') THEN 'boolean'
            WHEN whole IS NOT NULL THEN 'integer' WHEN value_num IS NOT NULL THEN 'fraction' ELSE 'text' END AS class
    FROM log WHERE attribute IS NOT NULL)
SELECT attribute, count(*) FILTER (class = 'null') AS n_null, count(*) FILTER (class = 'boolean') AS n_boolean,
    count(*) FILTER (class = 'integer') AS n_integer, count(*) FILTER (class = 'fraction') AS n_fraction,
    count(*) FILTER (class = 'text') AS n_text,
    CASE WHEN n_integer + n_fraction > n_boolean + n_text THEN 'continuous' ELSE 'categorical' END AS kind,
    CASE WHEN n_fraction > 0 THEN 'double' WHEN n_integer = 0 THEN NULL
        WHEN count(try_cast(whole AS TINYINT)) = n_integer THEN 'byte'
        WHEN count(try_cast(whole AS SMALLINT)) = n_integer THEN 'short'
        WHEN count(try_cast(whole AS INTEGER)) = n_integer THEN 'int' ELSE 'long' END AS number_type
FROM classed GROUP BY attribute"""

DICTIONARY_CONFORMANCE = f"""{DICTIONARY_CTES}
SELECT attribute, d.attribute IS NOT NULL AS declared, encoding, count(l.attribute) AS n_rows,
    count(*) FILTER (value = tombstone) AS n_tombstones,
    count(value) FILTER (value IS DISTINCT FROM tombstone AND CASE encoding
        WHEN 'int' THEN try_cast({_INTEGER_VALUE} AS INTEGER) IS NULL WHEN 'long' THEN {_INTEGER_VALUE} IS NULL
        WHEN 'double' THEN value_num IS NULL WHEN 'boolean' THEN value NOT IN ('true', 'false') END) AS n_violations
FROM (SELECT * FROM log WHERE attribute IS NOT NULL) l FULL JOIN described d USING (attribute)
GROUP BY ALL"""

LABEL_AUDIT = f"""{TYPED_CTES},
judged AS (
    SELECT entity, strftime(landed_at, '%Y-%m') AS landed_month,
        CASE WHEN entity IS NULL THEN 'no_entity'
            WHEN label_time IS NULL THEN 'bad_time'
            WHEN bool_or(outcome = '0') OVER point AND bool_or(outcome = '1') OVER point THEN 'conflict'
            WHEN count(*) OVER point > 1 THEN 'repeated'
            WHEN NOT EXISTS (FROM facts f WHERE f.entity = o.entity) THEN 'unknown_entity'
            WHEN NOT EXISTS (FROM facts f WHERE f.entity = o.entity AND fact_time < label_time) THEN 'no_history'
            ELSE 'ok' END AS verdict
    FROM observed o WINDOW point AS (PARTITION BY entity, rawtime))
SELECT landed_month, verdict, count(*) AS n_rows, count(DISTINCT entity) AS n_entities FROM judged GROUP BY ALL"""

SNAPSHOT_MELT = """WITH
usable AS (SELECT * FROM account_snapshots WHERE entity != '' AND taken_at IS NOT NULL),
numbers AS (
    UNPIVOT (
        SELECT entity, taken_at,
            COLUMNS(['cards', 'overdue_days', 'credit_cap', 'points', 'used_share', 'debt'])::DOUBLE
        FROM usable)
    ON COLUMNS(* EXCLUDE (entity, taken_at)) INTO NAME attribute VALUE cell),
texts AS (
    UNPIVOT (SELECT entity, taken_at, frozen::VARCHAR AS frozen, product FROM usable)
    ON frozen, product INTO NAME attribute VALUE cell)
SELECT entity, attribute, 'continuous' AS kind, cell AS value_num, NULL::VARCHAR AS value_text, taken_at AS fact_time
FROM numbers WHERE isfinite(cell)
UNION ALL SELECT entity, attribute, 'categorical', NULL, cell, taken_at FROM texts WHERE cell != ''"""

ATTRIBUTE_HISTORY_INTERVALS = f"""{TYPED_CTES},
readings AS (SELECT entity, attribute, fact_time, max(value) AS value FROM facts WHERE value IS NOT NULL GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity, attribute ORDER BY fact_time)
        - row_number() OVER (PARTITION BY entity, attribute, value ORDER BY fact_time) AS spell
    FROM readings),
spells AS (
    SELECT entity, attribute, value, spell, min(fact_time) AS valid_from, count(*) AS n_readings
    FROM numbered GROUP BY ALL)
SELECT entity, attribute, value, valid_from,
    lead(valid_from) OVER (PARTITION BY entity, attribute ORDER BY valid_from) AS valid_to, n_readings
FROM spells QUALIFY value != 'NA'"""
