-- Each company's merged master as a map.
-- uses: master_merge
SELECT ent_id, map_from_entries(list({'k': field_name, 'v': field_value})) AS f
FROM master_merge GROUP BY ent_id
