-- uses: new_document_lines
WITH counted AS (
    SELECT ent_id, concat(collection, CASE collection WHEN 'ent_new_media' THEN f['type'] END) AS kind,
           count(DISTINCT doc_id) AS documents
    FROM new_document_lines
    WHERE CASE collection
          WHEN 'ent_abnormal_opt' THEN f['abntime'] IS NOT NULL AND f['remDate'] IS NULL
          WHEN 'ent_invest_company' THEN f['brunch'] IS NOT NULL AND f['isBrunch'] = '1'
          WHEN 'ent_contacts' THEN f['type'] IS DISTINCT FROM '6' ELSE true END
    GROUP BY ALL
)
SELECT index_id, ent_id,
       list_sum([abnormal_count, n['ent_abnormal_opt']])::BIGINT AS abnormal_count,
       list_sum([app_count, n['ent_apps']])::BIGINT AS app_count,
       list_sum([branch_count, n['ent_invest_company']])::BIGINT AS branch_count,
       list_sum([brand_count, n['ent_brand']])::BIGINT AS brand_count,
       list_sum([cert_count, n['ent_cert']])::BIGINT AS cert_count,
       list_sum([contact_count, n['ent_contacts']])::BIGINT AS contact_count,
       list_sum([ec_shop_count, n['ent_ecommerce']])::BIGINT AS ec_shop_count,
       list_sum([goods_count, n['ent_goods']])::BIGINT AS goods_count,
       list_sum([lic_count, n['ent_licence']])::BIGINT AS lic_count,
       list_sum([punishment_count, n['ent_punishment']])::BIGINT AS punishment_count,
       list_sum([sr_count, n['ent_software']])::BIGINT AS sr_count,
       list_sum([wechat_count, n['ent_new_media1']])::BIGINT AS wechat_count,
       list_sum([weibo_org_count, n['ent_new_media2']])::BIGINT AS weibo_org_count
FROM company_index LEFT JOIN (
    SELECT ent_id, map_from_entries(list({'k': kind, 'v': documents})) AS n FROM counted GROUP BY ent_id
) USING (ent_id)
