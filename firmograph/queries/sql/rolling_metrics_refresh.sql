-- uses: company_records
WITH windows(metric, collection, field, least_age, age_limit) AS (VALUES
    ('lm_news_count', 'ent_news', 'pubDate', NULL, 30),
    ('cert_this_year_count', 'ent_cert', 'pubDate', NULL, 365),
    ('ly_patent_count', 'ent_patent', 'appDate', NULL, 365),
    ('ly_patent_public_count', 'ent_patent', 'pubDate', NULL, 365),
    ('tm_valid_count', 'ent_trademark', 'propertyEndDate', NULL, 1),
    ('tm_invalid_count', 'ent_trademark', 'propertyEndDate', 1, NULL),
    ('ltm_post_count', 'ent_recruit', 'rdate', NULL, 90),
    ('ltm_job_count', 'ent_recruit', 'rdate', NULL, 90)
), aged AS (
    SELECT ent_id, metric, least_age, age_limit, DATE '2020-12-01' - f[field]::DATE AS age,
           CASE metric WHEN 'ltm_job_count' THEN coalesce(whole['num'], 1) ELSE 1 END AS weight
    FROM company_records JOIN windows USING (collection)
)
SELECT ent_id, metric,
       coalesce(sum(weight) FILTER (age >= least_age OR age < age_limit), 0)::BIGINT AS old_value,
       coalesce(sum(weight) FILTER (age + 7 >= least_age OR age + 7 < age_limit), 0)::BIGINT
           AS new_value
FROM aged GROUP BY ent_id, metric HAVING old_value <> new_value
