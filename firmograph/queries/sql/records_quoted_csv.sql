-- uses: records
SELECT collection,
       array_to_string(['"' || replace(coalesce(f[name], ''), '"', '""') || '"' FOR name IN names], ',')
           AS csv_line
FROM records JOIN (
    SELECT collection, list(DISTINCT name ORDER BY name) AS names
    FROM (SELECT collection, unnest(map_keys(f)) AS name FROM records) GROUP BY collection
) USING (collection)
