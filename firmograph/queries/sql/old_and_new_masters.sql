-- The masters merged separately from the base load and from the later loads.
-- uses: master_values
SELECT ent_id, field_name, field_value,
       CASE WHEN load_date > DATE '2020-11-21' THEN 'new' ELSE 'old' END AS origin
FROM master_values
QUALIFY row_number() OVER (PARTITION BY ent_id, field_name, origin
    ORDER BY record_time DESC NULLS LAST, doc_id DESC NULLS LAST, field_value DESC) = 1
