-- uses: record_counts, records
SELECT ent_id, (n['ent_new_media'] IS NULL)::INT AS no_we_media,
       (coalesce(wechat_count, 0) = 0)::INT AS no_wechat,
       (coalesce(weibo_org_count, 0) = 0)::INT AS no_weibo, wechat_count, weibo_org_count,
       (n['ent_news'] IS NULL)::INT AS no_news, lm_news_count
FROM record_counts LEFT JOIN (
    SELECT ent_id, count(*) FILTER (f['type'] = '1') AS wechat_count,
           count(*) FILTER (f['type'] = '2') AS weibo_org_count
    FROM records WHERE collection = 'ent_new_media' GROUP BY ent_id
) USING (ent_id) LEFT JOIN (
    SELECT ent_id, count(*) FILTER (DATE '2020-12-01' - f['pubDate']::DATE < 30) AS lm_news_count
    FROM records WHERE collection = 'ent_news' GROUP BY ent_id
) USING (ent_id)
