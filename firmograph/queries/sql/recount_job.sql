-- uses: record_counts, records, master_overlay, metrics_media
SELECT ent_id, op_scope, added_records, no_licence, n['ent_contacts'] AS contact_count,
       CASE WHEN n['ent_ecommerce'] > 0 THEN shops END AS ec_shop_count, app_score_avg,
       n['ent_promotion'] AS prmt_key_count, n['ent_promotion'] AS prmt_links_count,
       (n['ent_promotion'] IS NULL)::INT AS no_prmt, n['ent_licence'] AS lic_count,
       n['ent_cert'] AS cert_count, n['ent_patent'] AS patent_count, lm_news_count
FROM record_counts JOIN metrics_media USING (ent_id) JOIN (
    SELECT ent_id,
           count(*) FILTER (collection <> 'ent' AND first_load > DATE '2020-11-21') AS added_records,
           (count(*) FILTER (collection = 'ent_licence' AND f['valTo'] > '2020-12-01') = 0)::INT
               AS no_licence,
           count(DISTINCT f['shopName']) FILTER (collection = 'ent_ecommerce') AS shops,
           avg(num['appScore']) FILTER (collection = 'ent_apps') AS app_score_avg
    FROM records GROUP BY ent_id
) USING (ent_id) LEFT JOIN (
    SELECT ent_id, field_value AS op_scope FROM master_overlay WHERE field_name = 'opScope'
) USING (ent_id)
