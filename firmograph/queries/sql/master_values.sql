-- Every field of every accepted master line.
-- uses: clean_lines
SELECT ent_id, load_date, record_time, doc_id, e.name AS field_name, e.value AS field_value
FROM (SELECT *, unnest(fields) AS e FROM clean_lines WHERE collection = 'ent')
