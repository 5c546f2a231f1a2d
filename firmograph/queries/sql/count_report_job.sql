-- uses: masters, records
SELECT ent_id, cardinality(f)::INT AS ent_field_count,
       coalesce(f['updatedAt'], f['createdAt'])::TIMESTAMP AS ent_time,
       (1 + coalesce(len(found), 0))::INT AS collection_count, coalesce(found, []) AS children
FROM masters LEFT JOIN (
    SELECT ent_id, list({'collection': collection, 'record_count': record_count,
                         'newest_time': newest_time} ORDER BY collection) AS found
    FROM (
        SELECT ent_id, collection, count(*) AS record_count,
               coalesce(max(f['updatedAt']), max(f['createdAt']))::TIMESTAMP AS newest_time
        FROM records WHERE collection <> 'ent' GROUP BY ALL
    ) GROUP BY ent_id
) USING (ent_id)
