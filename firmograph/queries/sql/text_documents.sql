-- The documents of the registry and catalog collections.
-- uses: company_records, text_document_shapes
SELECT family, collection AS index_name, doc_id, ent_id,
       [{'name': s.name,
         'value': CASE s.name WHEN 'caseDesc'
                  THEN regexp_replace(replace(f[s.source], '\r\n', ''), '[\r\n ]', '', 'g')
                  ELSE f[s.source] END}
        FOR s IN shape IF f[s.source] IS NOT NULL] AS fields
FROM company_records JOIN (
    SELECT family, collection, list({'name': name, 'source': source} ORDER BY name) AS shape
    FROM text_document_shapes GROUP BY ALL
) USING (collection)
