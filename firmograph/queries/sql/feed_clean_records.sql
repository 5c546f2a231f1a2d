-- uses: records
SELECT collection, ent_id, doc_id, fields, copies FROM records
