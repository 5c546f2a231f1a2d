-- uses: record_counts, records
SELECT ent_id, (n['ent_apps'] IS NULL)::INT AS no_app, n['ent_apps'] AS app_count,
       ratings / n['ent_apps'] AS app_score_avg, downloads AS app_download_count
FROM record_counts LEFT JOIN (
    SELECT ent_id, coalesce(sum(num['appFraction']), 0) AS ratings,
           coalesce(sum(whole['appDownloadCount']), 0)::BIGINT AS downloads
    FROM records WHERE collection = 'ent_apps' GROUP BY ent_id
) USING (ent_id)
