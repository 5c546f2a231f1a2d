"""DuckDB equivalents of the predefined queries whose results can be expressed exactly in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER best::INT AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload,
        CASE WHEN strlen(html) >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, url
FROM payloads
"""

BOILERPLATE_FREE_TEXTS = r"""
WITH lines AS (
    SELECT doc_id, source, hash(text) AS page, line, number,
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, number)
),
sites AS (
    SELECT source, count(DISTINCT page) AS pages FROM lines WHERE content != '' GROUP BY source
),
boilerplate AS (
    SELECT lines.source, content
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
    WHERE content != ''
    GROUP BY lines.source, content, pages
    HAVING count(DISTINCT page) >= 3 AND 50 * count(DISTINCT page) > pages
),
stripped AS (
    SELECT doc_id, count(*) AS n_lines, count(b.content) AS dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (b.content IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate b
        ON lines.source IS NOT DISTINCT FROM b.source AND lines.content = b.content
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0)::INT AS n_lines,
    coalesce(dropped_lines, 0)::INT AS dropped_lines, stripped.text
FROM documents LEFT JOIN stripped USING (doc_id)
"""
