-- uses: master_typed, company_industry, metrics_contacts, metrics_recruiting, metrics_risk
SELECT ['cell', 'sector', NULL, 'total'][1 + grouping(own_sector, own_province)] AS level,
       coalesce(own_sector, 'all') AS sector, coalesce(own_province, 'all') AS province,
       count(*) AS company_count,
       count(*) FILTER (corp_status IS NULL OR corp_status NOT IN ('注销', '吊销')) AS active_count,
       count(*) FILTER (no_mobile * no_tel * no_email = 0) AS reachable_count,
       count(*) FILTER (ltm_post_count > 0) AS hiring_count,
       count(*) FILTER (is_abnormally = 1) AS abnormal_count,
       (sum(reg_caption) FILTER (reg_cap_cur_cn = '人民币'))::DECIMAL(28, 2) AS capital_cny
FROM (
    SELECT *, coalesce(string_split(industry_category, ',')[1], 'unknown') AS own_sector,
           coalesce(reg_prov, 'unknown') AS own_province
    FROM master_typed JOIN company_industry USING (ent_id) JOIN metrics_contacts USING (ent_id)
    JOIN metrics_recruiting USING (ent_id) JOIN metrics_risk USING (ent_id)
)
GROUP BY ROLLUP (own_sector, own_province) HAVING count(*) > 0
