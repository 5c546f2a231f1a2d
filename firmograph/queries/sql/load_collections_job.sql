SELECT 'store_bids' AS source_name, count(*) AS row_count, count(DISTINCT ent_id) AS entity_count,
       0::BIGINT AS list_entries
FROM store_bids
UNION ALL
SELECT 'store_contacts', count(*), count(DISTINCT ent_id), coalesce(sum(len(sources)), 0)::BIGINT
FROM store_contacts
UNION ALL
SELECT 'store_websites', count(*), count(DISTINCT ent_id),
       (coalesce(sum(len(ip_list)), 0) + coalesce(sum(len(icp_list)), 0))::BIGINT
FROM store_websites
UNION ALL
SELECT 'company_index', count(*), count(DISTINCT ent_id), 0 FROM company_index
