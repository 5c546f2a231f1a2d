WITH placed AS (
    SELECT raw_line, regexp_extract(
        regexp_replace(file_path, '^exports/(\d{4}-\d\d-\d\d)/([^/]*)\.json$', 'exports/\2/\1'),
        '^exports/([a-z][a-z0-9_]*)/(\d{4}-\d\d-\d\d)$', ['collection', 'day']) AS place
    FROM export_lines
)
SELECT place.collection AS collection, try_cast(place.day AS DATE) AS load_date,
       place.collection || '|' || raw_line AS tagged_line
FROM placed WHERE load_date IS NOT NULL
