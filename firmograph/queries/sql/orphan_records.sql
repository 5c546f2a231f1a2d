-- uses: records
SELECT ent_id, max(f['entName']) AS ent_name, count(*) AS record_count,
       list(DISTINCT collection ORDER BY collection) AS collections, max(record_time) AS last_seen
FROM records GROUP BY ent_id HAVING NOT bool_or(collection = 'ent')
