-- uses: master_values
WITH loads AS (
    SELECT ent_id, min(load_date) AS first_load, max(load_date) AS last_load,
           count(DISTINCT load_date)::INT AS load_count
    FROM master_values GROUP BY ent_id
), stored AS (
    SELECT * FROM master_values JOIN loads USING (ent_id) WHERE load_date = last_load
    QUALIFY row_number() OVER (PARTITION BY ent_id, field_name
        ORDER BY record_time DESC NULLS LAST, doc_id DESC NULLS LAST, field_value DESC) = 1
)
SELECT ent_id, first_load, last_load, load_count,
       max(field_value) FILTER (field_name = 'entName') AS ent_name,
       max(field_value) FILTER (field_name = 'corpStatusString') AS corp_status_string,
       max(field_value) FILTER (field_name = 'opScope') AS op_scope, count(*)::INT AS field_count
FROM stored GROUP BY ALL
