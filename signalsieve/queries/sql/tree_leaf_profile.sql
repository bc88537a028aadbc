SELECT model, tree_no, node_no, leaf_value, count(label) AS row_count,
       count(*) FILTER (label = 1) AS positive_rows, avg(label) AS positive_share
FROM tree_nodes
LEFT JOIN (SELECT model, tree_no, node_no, label FROM reached_leaves WHERE label IN (0, 1))
    USING (model, tree_no, node_no)
WHERE feature_no = 0
GROUP BY model, tree_no, node_no, leaf_value
