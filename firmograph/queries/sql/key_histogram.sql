-- uses: screened_lines
SELECT coalesce(ent_id, '') AS ent_key, count(*) AS line_count,
       count(DISTINCT collection)::INT AS collection_count,
       count(*) / sum(count(*)) OVER () AS share,
       rank() OVER (ORDER BY count(*) DESC) AS count_rank
FROM screened_lines WHERE body IS NOT NULL GROUP BY 1
