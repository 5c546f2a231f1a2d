-- uses: records
SELECT collection, ent_id, count(*) AS record_count, count(DISTINCT doc_id) AS document_count,
       max(record_time) AS newest_time
FROM records GROUP BY ALL
