-- uses: old_and_new_masters
SELECT * FROM old_and_new_masters
WHERE origin = 'old'
   OR ent_id NOT IN (SELECT ent_id FROM old_and_new_masters WHERE origin = 'old')
   OR field_name IN (
       'uniscId', 'regNo', 'legalName', 'entTypeCN', 'corpStatusString', 'estDate', 'apprDate',
       'opFrom', 'opScope', 'category', 'products', 'regCaption', 'regCapCurCN', 'employeesMin',
       'employeesMax', 'regProv', 'regCity', 'dom', 'location', 'sourceUrl', 'spider')
QUALIFY row_number() OVER (PARTITION BY ent_id, field_name ORDER BY origin) = 1
