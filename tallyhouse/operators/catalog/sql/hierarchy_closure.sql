SELECT node_id, ancestor_id, distance, path,
       first(CASE WHEN parent_id IS NULL THEN 'root' WHEN list_contains(visited, parent_id) THEN 'loop'
                  ELSE 'missing_parent' END) OVER (PARTITION BY node_id ORDER BY distance DESC) AS ending
FROM {{tree_walks}}
