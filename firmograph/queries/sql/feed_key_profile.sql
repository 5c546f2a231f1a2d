-- uses: parsed_lines, line_values
SELECT collection, name AS field_name,
       CASE WHEN v.json_type = 'VARCHAR' THEN 'string'
            WHEN v.json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(v.json_type) END AS json_type,
       count(*) AS line_count,
       count(*) FILTER (text IS NULL AND v.json_type <> 'OBJECT') AS blank_count,
       min(load_date) AS first_load, max(load_date) AS last_load
FROM parsed_lines JOIN line_values AS v USING (line_id)
GROUP BY 1, 2, 3
