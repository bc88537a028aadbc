-- The leaf at which each collision ends in each tree.
WITH RECURSIVE walk AS (
    SELECT collision_id, label, features, root.*
    FROM scorable_collisions, tree_nodes AS root
    WHERE node_no = 1
    UNION ALL
    SELECT collision_id, label, features, child.*
    FROM walk
    JOIN tree_nodes AS child
      ON child.model = walk.model AND child.tree_no = walk.tree_no
     AND child.node_no = 2 * walk.node_no + (features[walk.feature_no] > walk.threshold)::INT
    WHERE walk.feature_no > 0
)
SELECT * EXCLUDE (features) FROM walk WHERE feature_no = 0
