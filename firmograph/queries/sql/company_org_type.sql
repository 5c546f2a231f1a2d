-- uses: masters
WITH keywords(rule_ord, rule_label, needles) AS (VALUES
    (1, '港澳台', ['港', '澳', '台']),
    (2, '外资', ['外国', '外资']),
    (3, '国营', ['国有', '国营', '集体', '公有制', '全民所有制']),
    (4, '民营', ['私人', '民营', '自然人']),
    (5, '农资', ['农业', '农资', '农民']),
    (6, '个体户', ['个人', '个体']),
    (7, '社会团体', ['协会', '团', '组织', '机构'])
), tests AS (
    SELECT 1 AS tier, 'rule' AS decided_by, rule_ord, rule_label, needle
    FROM match_rules WHERE rule_set = 'org_type'
    UNION ALL SELECT 2, 'keyword', rule_ord, rule_label, unnest(needles) FROM keywords
    UNION ALL SELECT 3, 'default', 0, '其他类型', ''
)
SELECT ent_id, rule_label AS agent_type, decided_by
FROM (SELECT ent_id, f['entTypeCN'] AS legal_form FROM masters)
LEFT JOIN tests ON contains(legal_form, needle)
QUALIFY row_number() OVER (PARTITION BY ent_id ORDER BY tier, rule_ord) = 1
