-- uses: company_records
WITH sites AS (
    SELECT map_from_entries(list({'k': needle, 'v': label})) AS labels
    FROM (
        SELECT needle, CASE needle WHEN '年报' THEN needle
                       ELSE arg_min(rule_label, rule_ord) || '-' || needle END AS label
        FROM match_rules WHERE rule_set = 'source_site' GROUP BY needle
    )
), contacts AS (
    SELECT doc_id, ent_id, f['content'] AS content,
           try_cast(regexp_extract(f['type'], '^[1-6]$') AS INT) AS contact_type,
           json_extract_string(try_cast(f['source'] AS JSON), '$[*].name') AS site_names,
           (SELECT labels FROM sites) AS labels
    FROM company_records WHERE collection = 'ent_contacts'
), classified AS (
    SELECT *, CASE WHEN contact_type IS NOT NULL
                   THEN nullif(array_to_string([labels[site] FOR site IN site_names], '#'), '')
              END AS sources
    FROM contacts
)
SELECT doc_id, ent_id, content, contact_type,
       ['mobileSrc', 'telSrc', 'emailSrc', 'qqSrc', 'wxSrc', 'faxSrc'][contact_type] AS source_field,
       sources,
       ['手机', '固话', '邮箱', 'QQ', '微信', '传真'][contact_type] || (row_number() OVER (
           PARTITION BY ent_id ORDER BY doc_id NULLS FIRST, contact_type NULLS FIRST,
           content NULLS FIRST, sources NULLS FIRST) - 1) AS display_name
FROM classified
