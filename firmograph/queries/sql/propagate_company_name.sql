-- uses: old_and_new_masters
SELECT doc_id, b.ent_id, coalesce(field_value, b.ent_name) AS ent_name,
       coalesce(field_value, b.ent_name) IS DISTINCT FROM b.ent_name AS changed
FROM store_bids AS b LEFT JOIN (
    SELECT * FROM old_and_new_masters SEMI JOIN company_index USING (ent_id)
    WHERE origin = 'new' AND field_name = 'entName'
) USING (ent_id)
