-- uses: screened_lines, records, company_records
SELECT 'lines' AS stage, count(*) AS row_count FROM screened_lines
UNION ALL SELECT 'parsed', count(body) FROM screened_lines
UNION ALL SELECT 'accepted', count(*) FROM screened_lines WHERE reason IS NULL
UNION ALL SELECT 'records', count(*) FROM records
UNION ALL SELECT 'company_records', count(*) FROM company_records
UNION ALL SELECT 'entities', count(DISTINCT ent_id) FROM records
UNION ALL SELECT 'companies', count(DISTINCT ent_id) FROM company_records
