-- For each company, a map from the collections it has records in to their number.
-- uses: company_records
SELECT ent_id, map_from_entries(list({'k': collection, 'v': records})) AS n
FROM (SELECT ent_id, collection, count(*) AS records FROM company_records GROUP BY ALL)
GROUP BY ent_id
