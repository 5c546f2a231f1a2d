SELECT index_id, reg_prov, corp_status,
       (row_number() OVER (PARTITION BY reg_prov, corp_status ORDER BY index_id))::INT AS hit_rank,
       count(*) OVER (PARTITION BY reg_prov, corp_status) AS total_hits, ent_id, ent_name
FROM company_index
WHERE reg_prov IS NOT NULL AND corp_status IS NOT NULL AND no_mobile = 0
QUALIFY hit_rank <= 100
