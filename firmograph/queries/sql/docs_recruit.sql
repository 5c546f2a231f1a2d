-- uses: company_records
SELECT doc_id, ent_id, f['title'] AS recruit_title,
       regexp_replace(f['jobDesc'], '\n,?| ', '', 'g') AS job_desc, f['salary'] AS salary,
       f['salaryFrom'] AS salary_from, f['salaryTo'] AS salary_to, f['address'] AS address,
       f['city'] AS city, f['prov'] AS province, f['category'] AS post_type, f['welfare'] AS welfare,
       f['rdate']::DATE AS rdate
FROM company_records WHERE collection = 'ent_recruit'
