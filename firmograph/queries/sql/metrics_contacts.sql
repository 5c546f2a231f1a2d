-- uses: record_counts, records
SELECT ent_id, (NOT coalesce(list_contains(kinds, '1'), false))::INT AS no_mobile,
       (NOT coalesce(list_contains(kinds, '2'), false))::INT AS no_tel,
       (NOT coalesce(list_contains(kinds, '3'), false))::INT AS no_email,
       n['ent_contacts'] - faxes AS contact_count
FROM record_counts LEFT JOIN (
    SELECT ent_id, list(f['type']) AS kinds, count(*) FILTER (f['type'] = '6') AS faxes
    FROM records WHERE collection = 'ent_contacts' GROUP BY ent_id
) USING (ent_id)
