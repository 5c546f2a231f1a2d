-- uses: tag_exports_job
SELECT collection, load_date, count(*) AS line_count, sum(length(tagged_line))::BIGINT AS char_count
FROM tag_exports_job GROUP BY ALL
