-- uses: clean_lines
WITH batch AS (
    SELECT *, f['content'] AS contact_value FROM clean_lines
    WHERE collection = 'ent_contacts' AND load_date > DATE '2020-11-21' AND f['content'] IS NOT NULL
), targets AS (
    SELECT s.* FROM store_contacts AS s SEMI JOIN batch USING (ent_id, contact_value)
    QUALIFY row_number() OVER (PARTITION BY ent_id, contact_value ORDER BY doc_id) = 1
), entries AS (
    SELECT ent_id, contact_value, entry ->> 'name' AS site_name, entry ->> 'url' AS url
    FROM (SELECT *, unnest(json_extract(try_cast(f['source'] AS JSON), '$[*]')) AS entry FROM batch)
    UNION SELECT ent_id, contact_value, unnest(sources, recursive := true) FROM targets
), united AS (
    SELECT ent_id, contact_value, list({'site_name': site_name, 'url': url}
                                       ORDER BY site_name NULLS FIRST, url NULLS FIRST) AS found
    FROM entries GROUP BY ALL
)
SELECT coalesce(t.doc_id, b.doc_id) AS doc_id, ent_id, contact_value, whole['type'] AS contact_type,
       coalesce(found, []) AS sources,
       CASE WHEN t.doc_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM batch AS b
LEFT JOIN targets AS t USING (ent_id, contact_value) LEFT JOIN united USING (ent_id, contact_value)
QUALIFY row_number() OVER (PARTITION BY ent_id, contact_value ORDER BY load_date DESC,
    record_time DESC NULLS LAST, b.doc_id DESC NULLS LAST, f['type'] DESC NULLS LAST) = 1
UNION ALL
SELECT doc_id, ent_id, contact_value, contact_type, sources, 'kept'
FROM store_contacts ANTI JOIN targets USING (doc_id)
