-- uses: clean_lines, records
SELECT collection, accepted_lines, distinct_lines, record_count, document_count, changed_documents,
       max_versions
FROM (
    SELECT collection, count(*) AS accepted_lines, count(DISTINCT raw_line) AS distinct_lines
    FROM clean_lines GROUP BY collection
) JOIN (
    SELECT collection, sum(versions)::BIGINT AS record_count, count(doc_id) AS document_count,
           count(doc_id) FILTER (versions > 1) AS changed_documents,
           coalesce(max(versions) FILTER (doc_id IS NOT NULL), 0) AS max_versions
    FROM (SELECT collection, doc_id, count(*) AS versions FROM records GROUP BY ALL)
    GROUP BY collection
) USING (collection)
