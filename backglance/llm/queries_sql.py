"""DuckDB versions of the corpus queries expressible in SQL. They compare all pairs, so they only suit small tables."""

_REACHABILITY_CTE = """
reached(id, other) AS (
    SELECT id, id FROM members
    UNION SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

DOCUMENT_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
held AS (
    SELECT DISTINCT id,
           unnest([array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
members AS (SELECT id, count(shingle) AS size FROM split LEFT JOIN held USING (id) GROUP BY id),
common AS (SELECT x.id AS a, y.id AS b, count(*) AS n FROM held x JOIN held y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN members x ON x.id = a JOIN members y ON y.id = b
    WHERE 100 * n >= 80 * (x.size + y.size - n)
),
{_REACHABILITY_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept FROM members JOIN components USING (id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE members AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
sound AS MATERIALIZED (
    FROM members
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM sound x JOIN sound y USING (label)
    WHERE x.id != y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.93
),
{_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""
