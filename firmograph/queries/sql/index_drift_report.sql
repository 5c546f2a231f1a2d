-- uses: master_typed
WITH compared AS (
    SELECT ent_id, count(index_id) AS index_rows, bool_or(m.ent_id IS NOT NULL) AS has_master,
           list_sort(list_distinct(flatten(list([
               CASE WHEN i.ent_name IS DISTINCT FROM m.ent_name THEN 'ent_name' END,
               CASE WHEN i.unisc_id IS DISTINCT FROM m.unisc_id THEN 'unisc_id' END,
               CASE WHEN i.legal_name IS DISTINCT FROM m.legal_name THEN 'legal_name' END,
               CASE WHEN i.corp_status IS DISTINCT FROM m.corp_status THEN 'corp_status' END,
               CASE WHEN i.ent_type_cn IS DISTINCT FROM m.ent_type_cn THEN 'ent_type_cn' END,
               CASE WHEN i.reg_caption IS DISTINCT FROM m.reg_caption THEN 'reg_caption' END,
               CASE WHEN i.employees_min IS DISTINCT FROM m.employees_min THEN 'employees_min' END,
               CASE WHEN i.employees_max IS DISTINCT FROM m.employees_max THEN 'employees_max' END,
               CASE WHEN i.reg_prov IS DISTINCT FROM m.reg_prov THEN 'reg_prov' END,
               CASE WHEN i.op_scope IS DISTINCT FROM m.op_scope THEN 'op_scope' END
           ])))) AS differing
    FROM company_index AS i FULL JOIN master_typed AS m USING (ent_id) GROUP BY 1
)
SELECT ent_id,
       CASE WHEN index_rows = 0 THEN 'not_indexed' WHEN NOT has_master THEN 'no_master'
            WHEN len(differing) > 0 THEN 'stale' ELSE 'current' END AS state,
       index_rows, CASE state WHEN 'stale' THEN differing ELSE [] END AS stale_fields
FROM compared
