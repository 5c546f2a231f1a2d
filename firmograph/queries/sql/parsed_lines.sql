-- Every feed line with its tag, and its body if that is one JSON object.
SELECT row_number() OVER () AS line_id, folder, load_date, raw_line, collection,
       CASE WHEN collection <> '' AND json_valid(body) THEN body END AS body
FROM (
    SELECT *,
           regexp_replace(regexp_extract(raw_line, '^([^|{]*)\|', 1),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS collection,
           regexp_extract(raw_line, '(?s)\{.*') AS body
    FROM feed_lines
)
