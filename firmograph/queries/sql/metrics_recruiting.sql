-- uses: record_counts, records
SELECT ent_id, h.* EXCLUDE (ent_id)
FROM record_counts LEFT JOIN (
    SELECT ent_id, avg(pay) AS salary_avg, count(*) AS post_count,
           sum(openings)::BIGINT AS recruit_count, min(age)::INT AS days_since_post,
           count(*) FILTER (age < 90) AS ltm_post_count,
           coalesce(sum(openings) FILTER (age < 90), 0)::BIGINT AS ltm_job_count,
           string_agg(title, ',' ORDER BY age DESC, title) FILTER (age < 30) AS recruit_title_lm
    FROM (
        SELECT ent_id, list_avg([num['salaryFrom'], num['salaryTo']]) AS pay, f['title'] AS title,
               coalesce(whole['num'], 1) AS openings, DATE '2020-12-01' - f['rdate']::DATE AS age
        FROM records WHERE collection = 'ent_recruit'
    ) GROUP BY ent_id
) AS h USING (ent_id)
