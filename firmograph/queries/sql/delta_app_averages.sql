-- uses: clean_lines
WITH apps AS (
    SELECT * FROM clean_lines
    WHERE collection = 'ent_apps' AND doc_id IS NOT NULL AND ent_id IN (SELECT ent_id FROM company_index)
), states AS (
    SELECT loads.ent_id, loads.load_date, doc_id,
           first(num['appFraction'] ORDER BY apps.load_date DESC, record_time DESC NULLS LAST,
                 f['appFraction'] DESC) FILTER (f['appFraction'] IS NOT NULL) AS rating,
           first(whole['appDownloadCount'] ORDER BY apps.load_date DESC, record_time DESC NULLS LAST,
                 f['appDownloadCount'] DESC) FILTER (f['appDownloadCount'] IS NOT NULL) AS downloads
    FROM (SELECT DISTINCT ent_id, load_date FROM apps) AS loads
    JOIN apps ON apps.ent_id = loads.ent_id AND apps.load_date <= loads.load_date
    GROUP BY 1, 2, 3
)
SELECT ent_id, load_date, count(*) AS app_count, coalesce(sum(rating), 0) / count(*) AS app_score_avg,
       coalesce(sum(downloads), 0)::BIGINT AS app_download_count
FROM states GROUP BY ALL
