-- uses: clean_lines
WITH events AS (
    SELECT ent_id, load_date, f['stag'] AS stag, f['pubDate']::DATE AS stag_date FROM clean_lines
    WHERE collection = 'ent_funding_event' AND stag IS NOT NULL AND stag_date IS NOT NULL
      AND ent_id IN (SELECT ent_id FROM company_index)
)
SELECT loads.ent_id, loads.load_date, stag, stag_date, events.load_date = loads.load_date AS replaced
FROM (SELECT DISTINCT ent_id, load_date FROM events) AS loads
JOIN events ON events.ent_id = loads.ent_id AND events.load_date <= loads.load_date
QUALIFY row_number() OVER (PARTITION BY loads.ent_id, loads.load_date
    ORDER BY stag_date DESC, events.load_date, stag DESC) = 1
