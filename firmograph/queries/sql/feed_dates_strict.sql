-- uses: screened_lines, line_values
SELECT collection, name AS field_name, text AS raw_value,
       CASE WHEN year(rolled) BETWEEN 1800 AND 9999 THEN rolled END AS standard_value,
       CASE WHEN rolled IS NULL THEN text WHEN rolled > DATE '1800-01-01' THEN text[1:10] END
           AS strict_value,
       count(*) AS line_count
FROM screened_lines JOIN line_values USING (line_id)
WHERE reason IS NULL AND is_date AND text IS NOT NULL
GROUP BY ALL
