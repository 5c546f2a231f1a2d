-- uses: company_records
SELECT collection AS index_name, ent_id, count(*) AS document_count,
       count(DISTINCT doc_id) AS source_count
FROM company_records
WHERE collection IN (
    'ent_a_taxpayer', 'ent_abnormal_opt', 'ent_apps', 'ent_bids', 'ent_brand', 'ent_cert',
    'ent_contacts', 'ent_copyrights', 'ent_court_notice', 'ent_ecommerce', 'ent_funding_event',
    'ent_goods', 'ent_licence', 'ent_new_media', 'ent_news', 'ent_patent', 'ent_punishment',
    'ent_recruit', 'ent_software', 'ent_trademark', 'ent_website')
GROUP BY ALL
UNION ALL SELECT DISTINCT 'ent', ent_id, 1, 1 FROM company_records
