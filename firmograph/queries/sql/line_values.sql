-- Every top-level value of a line as text, null if blank, with its reading as epoch and as date.
-- uses: parsed_lines
WITH opened AS (
    SELECT line_id, e.key AS name, e.type AS json_type,
           CASE WHEN e.type = 'OBJECT'
                 AND json_keys(e.value) IN (['$oid'], ['$numberLong'], ['$numberDouble'])
                THEN json_extract_string(e.value, '$.*')[1]
                ELSE json_extract_string(e.value, '$') END AS written
    FROM parsed_lines, json_each(body) AS e
    WHERE body IS NOT NULL
)
SELECT line_id, name, json_type,
       CASE WHEN regexp_matches(written, '[^\x00-\x20]') THEN written END AS text,
       name IN ('createdAt', 'updatedAt', 'checkedAt') AS is_epoch,
       NOT is_epoch
           AND regexp_matches(name, '([Dd]ate|[Tt]ime|At|lastActive|^valFrom|^valTo)$') AS is_date,
       CASE WHEN is_epoch AND regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND try_cast(text AS DOUBLE) >= 0 AND try_cast(text AS DOUBLE) < 2147483648
            THEN make_timestamp(floor(text::DOUBLE)::BIGINT * 1000000) END AS moment,
       CASE WHEN is_date AND regexp_matches(text, '^\d{4}-\d\d-\d\d')
            THEN (make_date(text[1:4]::INT, 1, 1) + to_months(text[6:7]::INT - 1)
                  + to_days(text[9:10]::INT - 1))::DATE END AS rolled
FROM opened
