-- uses: company_records
SELECT ent_id, collection, count(*) AS record_count, sum(len(fields))::BIGINT AS field_count,
       min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM company_records GROUP BY ALL
