-- uses: masters, company_industry
SELECT *, (('0x' || md5(ent_id)[1:8])::BIGINT % bucket_count)::INT AS bucket
FROM (
    SELECT ent_id, string_split(industry_category, ',')[1] AS sector,
           ceil(count(*) OVER (PARTITION BY sector) / 10000)::INT AS bucket_count
    FROM masters JOIN company_industry USING (ent_id)
    WHERE f['opScope'] IS NOT NULL AND sector <> ''
      AND NOT regexp_matches(coalesce(f['corpStatusString'], ''), '^(注销|吊销)')
)
