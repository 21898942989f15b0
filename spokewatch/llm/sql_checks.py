"""DuckDB reference queries that independently validate the corpus queries expressible in SQL."""

from spokewatch.functions.sql_checks import build_reachability_cte

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), revisits AS (
    SELECT page_id, min(page_id) OVER (PARTITION BY payload_digest) AS refers_to
    FROM payloads WHERE payload_bytes >= 100 QUALIFY refers_to < page_id
)
SELECT payloads.*, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads LEFT JOIN revisits USING (page_id)
"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS node, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT node, list_distinct([
        array_to_string(words[first : first + 3], ' ')
        FOR first IN range(1, len(words) + 1) IF first = 1 OR first + 3 <= len(words)
    ]) AS shingles
    FROM worded
), entries AS MATERIALIZED (
    SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.node AS a, other.node AS b FROM entries one JOIN entries other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), {build_reachability_cte("sets", "links")}
SELECT node AS doc_id, len(shingles) AS n_shingles, min(other) AS component_id,
    count(*) AS component_size
FROM sets JOIN reach USING (node) GROUP BY 1, 2
"""
