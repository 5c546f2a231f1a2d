-- uses: record_counts, records
SELECT ent_id, (n['ent_cert'] IS NULL)::INT AS no_cert, n['ent_cert'] AS cert_count,
       cert_type, cert_type_ltm, cert_type_lsm, cert_this_year_count,
       (n['ent_licence'] IS NULL)::INT AS no_licence, n['ent_licence'] AS lic_count
FROM record_counts LEFT JOIN (
    SELECT ent_id, string_agg(DISTINCT kind, ',' ORDER BY kind) AS cert_type,
           string_agg(DISTINCT category, ',' ORDER BY category) FILTER (age < 90) AS cert_type_ltm,
           string_agg(DISTINCT category, ',' ORDER BY category) FILTER (age < 180) AS cert_type_lsm,
           count(*) FILTER (age < 365) AS cert_this_year_count
    FROM (
        SELECT ent_id, f['certType'] AS kind, f['certCategory'] AS category,
               DATE '2020-12-01' - f['pubDate']::DATE AS age
        FROM records WHERE collection = 'ent_cert'
    ) GROUP BY ent_id
) USING (ent_id)
