-- uses: masters
WITH RECURSIVE peeled AS (
    SELECT ent_id,
           replace(replace(translate(f['opScope'], '(【)】', '（（））'), '许可项目：', ''), '一般项目：', '')
               AS scope
    FROM masters WHERE f['opScope'] IS NOT NULL
    UNION
    SELECT ent_id, regexp_replace(scope, '（[^（）]*）', '', 'g')
    FROM peeled WHERE len(string_split(scope, '（')) = len(string_split(scope, '）'))
), split AS (
    SELECT ent_id, regexp_extract_all(replace(arg_min(scope, length(scope)), ' ', ''),
                                      '[^、；;:：，,。.^*＊〓#]+') AS pieces
    FROM peeled GROUP BY ent_id
)
SELECT ent_id, nullif(array_to_string(pieces, ','), '') AS terms, len(pieces)::INT AS term_count
FROM split
