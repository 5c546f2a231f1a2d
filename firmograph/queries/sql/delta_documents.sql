-- uses: clean_lines, text_document_shapes
WITH chosen AS (
    SELECT collection, ent_id, doc_id, name,
           first(f[source] ORDER BY load_date DESC, record_time DESC NULLS LAST, f[source] DESC)
               FILTER (f[source] IS NOT NULL) AS value,
           CASE WHEN min(load_date) > DATE '2020-11-21' THEN 'inserted'
                WHEN max(load_date) <= DATE '2020-11-21' THEN 'kept' ELSE 'updated' END AS action
    FROM clean_lines JOIN text_document_shapes USING (collection)
    WHERE doc_id IS NOT NULL AND ent_id IN (SELECT ent_id FROM company_index)
    GROUP BY 1, 2, 3, 4
)
SELECT collection AS index_name, ent_id, doc_id, action,
       coalesce(list({'name': name, 'value': CASE name WHEN 'caseDesc'
                      THEN regexp_replace(replace(value, '\r\n', ''), '[\r\n ]', '', 'g') ELSE value END}
                     ORDER BY name) FILTER (value IS NOT NULL), []) AS fields
FROM chosen GROUP BY 1, 2, 3, 4
