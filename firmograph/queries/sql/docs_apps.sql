-- uses: company_records
SELECT collection AS index_name, doc_id, ent_id, f['appName'] AS app_names, f['appDesc'] AS summary,
       f['appCategory'] AS app_category, f['appStores'] AS app_stores,
       f['appUpgradeTime']::DATE AS app_upgrade_time, num['appFraction'] AS app_fraction,
       whole['appDownloadCount'] AS app_download_count
FROM company_records WHERE collection = 'ent_apps'
UNION ALL
SELECT collection, doc_id, ent_id, f['name'], f['summary'], NULL, NULL, f['pubDate']::DATE, NULL, NULL
FROM company_records WHERE collection = 'ent_software'
