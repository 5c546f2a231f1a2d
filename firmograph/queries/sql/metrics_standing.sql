-- uses: record_counts, records
SELECT ent_id, (n['ent_a_taxpayer'] IS NOT NULL)::INT AS is_tax_a_rate,
       (n['ent_listed'] IS NOT NULL)::INT AS is_stock, (n['ent_top500'] IS NOT NULL)::INT AS is_top500,
       coalesce(list_contains(titles, '1'), false)::INT AS is_gazelle,
       coalesce(list_contains(titles, '2'), false)::INT AS is_unicorn,
       coalesce(list_contains(titles, '3'), false)::INT AS is_high_tech,
       (n['ent_annual_report'] IS NULL)::INT AS no_annual_report
FROM record_counts LEFT JOIN (
    SELECT ent_id, list(f['category']) AS titles
    FROM records WHERE collection = 'ent_growingup' GROUP BY ent_id
) USING (ent_id)
