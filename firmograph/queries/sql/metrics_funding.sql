-- uses: record_counts, records
SELECT ent_id, stag, n['ent_funding_event'] AS financing_count, branch_count,
       (coalesce(investments, 0) = 0)::INT AS no_invest
FROM record_counts LEFT JOIN (
    SELECT ent_id, f['stag'] AS stag
    FROM records WHERE collection = 'ent_funding_event' AND f['pubDate'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ent_id ORDER BY f['pubDate'] DESC, stag DESC NULLS LAST) = 1
) USING (ent_id) LEFT JOIN (
    SELECT ent_id, count(f['brunch']) FILTER (f['isBrunch'] = '1') AS branch_count,
           count(f['brunch']) FILTER (f['isBrunch'] = '0') AS investments
    FROM records WHERE collection = 'ent_invest_company' GROUP BY ent_id
) USING (ent_id)
