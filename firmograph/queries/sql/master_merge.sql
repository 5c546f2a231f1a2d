-- uses: master_values
SELECT ent_id, field_name, field_value
FROM master_values
QUALIFY row_number() OVER (PARTITION BY ent_id, field_name
    ORDER BY record_time DESC NULLS LAST, doc_id DESC NULLS LAST, field_value DESC) = 1
