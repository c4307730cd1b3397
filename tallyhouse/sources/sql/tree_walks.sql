-- Every step of the walk from each tree node towards its root.
WITH RECURSIVE walk AS (
    SELECT node_id, node_id AS ancestor_id, parent_id, 0 AS distance, name AS path, [node_id] AS visited
    FROM tree_nodes
    UNION ALL
    SELECT w.node_id, n.node_id, n.parent_id, distance + 1, n.name || '/' || path, list_append(visited, n.node_id)
    FROM walk w JOIN tree_nodes n ON n.node_id = w.parent_id
    WHERE NOT list_contains(visited, n.node_id)
)
SELECT * FROM walk
