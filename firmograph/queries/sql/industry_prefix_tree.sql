WITH RECURSIVE reached AS (
    SELECT node_id, NULL::VARCHAR AS prefix_parent, 1 AS depth, node_name AS path
    FROM industry_tree WHERE length(node_id) = 2
    UNION ALL
    SELECT c.node_id, p.node_id, p.depth + 1, p.path || ',' || c.node_name
    FROM reached AS p JOIN industry_tree AS c ON left(c.node_id, -1) = p.node_id
)
SELECT *, (SELECT count(*) FROM reached AS c WHERE c.prefix_parent = p.node_id) AS child_count
FROM reached AS p
