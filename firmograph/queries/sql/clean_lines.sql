-- The accepted lines with their cleaned fields: as a sorted list, and as maps of the texts (f), of
-- those that are integers (whole) and of those that are finite numbers (num).
-- uses: screened_lines, line_values
WITH cleaned AS (
    SELECT line_id, name,
           CASE WHEN is_epoch THEN strftime(moment, '%Y-%m-%d %H:%M:%S')
                WHEN NOT is_date THEN text
                WHEN year(rolled) BETWEEN 1800 AND 9999 THEN rolled::VARCHAR END AS value
    FROM line_values
), gathered AS (
    SELECT line_id, list_sort(list({'name': name, 'value': value})) AS fields
    FROM cleaned WHERE value IS NOT NULL GROUP BY line_id
)
SELECT line_id, collection, load_date, raw_line, ent_id, fields,
       map_from_entries(fields) AS f,
       map_from_entries([{'k': e.name, 'v': try_cast(e.value AS INT)} FOR e IN fields
                         IF regexp_full_match(e.value, '[+-]?\d+')]) AS whole,
       map_from_entries([{'k': e.name, 'v': try_cast(e.value AS DOUBLE)} FOR e IN fields
                         IF regexp_full_match(e.value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         AND isfinite(try_cast(e.value AS DOUBLE))]) AS num,
       f['_id'] AS doc_id,
       coalesce(f['updatedAt'], f['createdAt'])::TIMESTAMP AS record_time
FROM screened_lines JOIN gathered USING (line_id)
WHERE reason IS NULL
