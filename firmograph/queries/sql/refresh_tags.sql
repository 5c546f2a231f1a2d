-- uses: company_tags
SELECT index_id, ent_id, ent_name, coalesce(nullif(t.system_tags, ''), i.system_tags) AS system_tags,
       coalesce(nullif(t.system_tags, ''), i.system_tags) IS DISTINCT FROM i.system_tags AS changed
FROM company_index AS i LEFT JOIN company_tags AS t USING (ent_id)
