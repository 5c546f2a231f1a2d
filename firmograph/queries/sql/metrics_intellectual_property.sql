-- uses: record_counts, records
SELECT ent_id, (n['ent_patent'] IS NULL)::INT AS no_patent, (n['ent_software'] IS NULL)::INT AS no_sr,
       (n['ent_copyrights'] IS NULL)::INT AS no_cr, (n['ent_trademark'] IS NULL)::INT AS no_trademark,
       n['ent_patent'] AS patent_count, n['ent_software'] AS sr_count, n['ent_copyrights'] AS cr_count,
       ly_patent_count, ly_patent_public_count, tm_valid_count, tm_invalid_count
FROM record_counts LEFT JOIN (
    SELECT ent_id, count(*) FILTER (DATE '2020-12-01' - f['appDate']::DATE < 365) AS ly_patent_count,
           count(*) FILTER (DATE '2020-12-01' - f['pubDate']::DATE < 365) AS ly_patent_public_count
    FROM records WHERE collection = 'ent_patent' GROUP BY ent_id
) USING (ent_id) LEFT JOIN (
    SELECT ent_id, count(*) FILTER (f['propertyEndDate'] >= '2020-12-01') AS tm_valid_count,
           count(*) FILTER (f['propertyEndDate'] < '2020-12-01') AS tm_invalid_count
    FROM records WHERE collection = 'ent_trademark' GROUP BY ent_id
) USING (ent_id)
