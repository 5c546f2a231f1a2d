-- uses: records, company_records
WITH owned AS (
    SELECT collection, count(*) AS companies, sum(n)::BIGINT AS owned_records, max(n) AS most,
           first(ent_id ORDER BY n DESC, ent_id) AS top_ent_id
    FROM (SELECT collection, ent_id, count(*) AS n FROM company_records GROUP BY ALL)
    GROUP BY collection
)
SELECT collection, coalesce(companies, 0) AS company_count,
       coalesce(companies, 0) / nullif((SELECT count(DISTINCT ent_id) FROM company_records), 0)
           AS coverage,
       coalesce(owned_records, 0) AS record_count,
       all_records - coalesce(owned_records, 0) AS orphan_count,
       coalesce(most, 0) AS max_records, top_ent_id
FROM (SELECT collection, count(*) AS all_records FROM records GROUP BY collection)
LEFT JOIN owned USING (collection)
