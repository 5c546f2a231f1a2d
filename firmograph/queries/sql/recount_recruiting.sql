-- uses: company_records
SELECT ent_id, count(*) AS recruit_count, count(DISTINCT f['title']) AS post_count,
       count(*) FILTER (recent) AS ltm_job_count,
       count(DISTINCT f['title']) FILTER (recent) AS ltm_post_count,
       avg((whole['salaryFrom']::BIGINT + whole['salaryTo']) / 2) AS salary_avg,
       max(f['rdate'])::DATE AS newest_post
FROM (
    SELECT *, DATE '2020-12-01' - f['rdate']::DATE < 90 AS recent
    FROM company_records WHERE collection = 'ent_recruit'
) GROUP BY ent_id
