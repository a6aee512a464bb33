"""Independent DuckDB SQL reference implementations of analyses in `queries`."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i : i + 4], ' ') FOR i IN range(1, greatest(2, len(w) - 3))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.s = b.s AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached(doc_id, start) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, start FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n AS n_shingles, min(start) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""
