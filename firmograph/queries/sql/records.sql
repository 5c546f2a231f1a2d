-- One row per distinct collection and set of cleaned fields.
-- uses: clean_lines
SELECT l.* EXCLUDE (line_id, raw_line, load_date), copies, first_load
FROM clean_lines AS l
JOIN (
    SELECT min(line_id) AS line_id, count(*) AS copies, min(load_date) AS first_load
    FROM clean_lines GROUP BY collection, fields
) USING (line_id)
