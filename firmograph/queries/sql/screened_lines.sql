-- Every feed line with its company key and the reason to reject it, if any.
-- uses: parsed_lines, line_values
SELECT p.*, ent_id,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN bad_time THEN 'bad_time'
            WHEN ent_id IS NULL THEN 'no_key'
            WHEN ent_id = 'empty' THEN 'sentinel'
            WHEN collection = 'ent_invest_company' AND is_branch IS NULL THEN 'missing_field'
       END AS reason
FROM parsed_lines AS p
LEFT JOIN (
    SELECT line_id,
           bool_or(is_epoch AND text IS NOT NULL AND moment IS NULL) AS bad_time,
           max(text) FILTER (name = 'entId') AS ent_id,
           max(text) FILTER (name = 'isBrunch') AS is_branch
    FROM line_values GROUP BY line_id
) USING (line_id)
