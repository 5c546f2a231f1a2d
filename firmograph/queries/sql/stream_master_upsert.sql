-- uses: master_typed
SELECT ent_id, ent_name, legal_name, corp_status, reg_caption, employees_min, employees_max, reg_prov,
       op_scope, updated_at
FROM master_typed
