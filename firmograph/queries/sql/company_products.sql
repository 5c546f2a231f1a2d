-- uses: masters, records
WITH keywords AS (
    SELECT ent_id, record_time, doc_id, f['domainKeyword'] AS keyword,
           rtrim(regexp_replace(keyword, '[-★]', '', 'g'), ',') AS usable
    FROM records WHERE collection = 'ent_website' AND NOT contains(keyword, '请填写站点关键词')
), newest AS (
    SELECT ent_id, array_to_string(string_split(usable, ',')[1:2], ',') AS found
    FROM keywords WHERE usable <> ''
    QUALIFY row_number() OVER (PARTITION BY ent_id
        ORDER BY record_time DESC NULLS LAST, doc_id DESC NULLS LAST, keyword DESC) = 1
)
SELECT ent_id, coalesce(f['products'], found) AS products,
       CASE WHEN f['products'] IS NOT NULL THEN 'master' WHEN found IS NOT NULL THEN 'website' END
           AS origin
FROM masters LEFT JOIN newest USING (ent_id)
