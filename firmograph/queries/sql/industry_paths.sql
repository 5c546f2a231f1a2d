WITH RECURSIVE chains AS (
    SELECT node_id, node_id AS root_id, parent_id, node_name AS path FROM industry_tree
    UNION ALL
    SELECT c.node_id, p.node_id, p.parent_id, p.node_name || ',' || c.path
    FROM chains AS c JOIN industry_tree AS p
      ON p.node_id = c.parent_id AND length(p.node_id) < length(c.root_id)
)
SELECT node_id, length(node_id)::INT AS level, root_id, path, length(root_id) = 1 AS complete
FROM chains
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY length(root_id)) = 1
