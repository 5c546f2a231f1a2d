-- uses: clean_lines
SELECT collection, date_trunc('hour', record_time) AS hour_start, count(*) AS line_count,
       count(*) FILTER (delay > 0) AS late_count, max(delay)::INT AS max_delay_days
FROM (SELECT *, load_date - (record_time + INTERVAL 8 HOUR)::DATE AS delay FROM clean_lines)
WHERE load_date > DATE '2020-11-21' AND record_time IS NOT NULL
GROUP BY ALL
