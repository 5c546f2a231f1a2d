-- uses: company_records
SELECT doc_id, ent_id, f['entName'] AS ent_name, f['regProv'] AS reg_prov, f['regCity'] AS reg_city,
       f['regDistrict'] AS reg_district, f['pName'] AS p_name, f['pubTime']::DATE AS pub_time,
       f['agentName'] AS agent_name, f['category'] AS category, f['sourceUrl'] AS source_url,
       CASE WHEN category NOT IN ('工程建设', '政府采购', '土地', '药品采购', '国有产权', '矿业')
            THEN '其他' ELSE category END AS bids_category
FROM company_records WHERE collection = 'ent_bids'
