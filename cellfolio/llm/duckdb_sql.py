"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS goes
    FROM trimmed
), edited AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed_lines, 0) AS n_removed_lines, edited.text
FROM documents LEFT JOIN edited USING (doc_id)
"""

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
