-- uses: masters, industry_paths
WITH texts AS (
    SELECT ent_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT ent_id,
               [f['category']] || regexp_split_to_array(coalesce(f['opScope'], ''), '[,，;；、。:：（）^#]')
                   AS pieces
        FROM masters
    )
), best AS (
    SELECT ent_id, node_id, place
    FROM texts JOIN industry_tree
      ON node_name = nullif(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
    QUALIFY row_number() OVER (PARTITION BY ent_id ORDER BY place, node_ord) = 1
)
SELECT ent_id, node_id, path AS industry_category,
       CASE WHEN place = 1 THEN 'category' WHEN place > 1 THEN 'scope' END AS matched_by
FROM masters LEFT JOIN best USING (ent_id) LEFT JOIN industry_paths USING (node_id)
