"""DuckDB equivalents of the corpus queries that can be expressed in SQL, using all-pairs comparison."""

_COMPONENTS = """
reach(id, other) AS (
    SELECT id, id FROM members
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE spelled AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
members AS (
    SELECT id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
        [array_to_string(words[i:i + 2], ' ') FOR i IN generate_series(1, greatest(len(words) - 2, 1))]
    ) END AS shingles
    FROM spelled
),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM members),
links AS (
    SELECT a.id, b.id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
{_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM members JOIN components USING (id)
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE members AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM members
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b USING (label)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
    component_id, id = component_id AS kept
FROM components
"""
