WITH split AS (
    SELECT regexp_replace(split_part(raw_line, '|', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               AS collection,
           try_cast(regexp_extract(raw_line, '(?s)\|(.*)', 1) AS JSON) ->> 'entId' AS ent_id
    FROM feed_lines
)
SELECT ent_id, count(DISTINCT collection)::INT AS collection_count, count(*) AS document_count,
       count(*) FILTER (collection = 'ent') AS master_count
FROM split
WHERE collection <> '' AND regexp_matches(ent_id, '[^\x00-\x20]') AND ent_id <> 'empty'
GROUP BY ent_id HAVING master_count > 0 AND collection_count > 1
