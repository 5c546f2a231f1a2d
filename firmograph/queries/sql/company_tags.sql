-- uses: master_typed, company_industry, company_products, company_org_type
-- uses: metrics_standing, metrics_risk, metrics_funding, metrics_certificates
SELECT ent_id, concat_ws(',',
    corp_status,
    CASE is_abnormally WHEN 1 THEN '经营异常' END,
    CASE is_top500 WHEN 1 THEN '500强企业' END,
    CASE is_gazelle WHEN 1 THEN '瞪羚企业' END,
    CASE is_unicorn WHEN 1 THEN '独角兽企业' END,
    CASE is_high_tech WHEN 1 THEN '高新企业' END,
    CASE is_stock WHEN 1 THEN '上市企业' END,
    trim(stag, blanks),
    CASE is_tax_a_rate WHEN 1 THEN 'A级纳税人' END,
    trim(agent_type, blanks),
    '注册资本' || reg_caption || '万'
        || CASE reg_cap_cur_cn WHEN '人民币' THEN '元' ELSE trim(reg_cap_cur_cn, blanks) END,
    '公司人数' || employees_min || '-' || nullif(employees_max, 0) || '人',
    trim(cert_type, blanks),
    trim(industry_category, blanks),
    trim(products, blanks)) AS system_tags
FROM (SELECT *, array_to_string([chr(n::INT) FOR n IN range(33)], '') AS blanks FROM master_typed)
JOIN company_industry USING (ent_id) JOIN company_products USING (ent_id)
JOIN company_org_type USING (ent_id) JOIN metrics_standing USING (ent_id)
JOIN metrics_risk USING (ent_id) JOIN metrics_funding USING (ent_id)
JOIN metrics_certificates USING (ent_id)
