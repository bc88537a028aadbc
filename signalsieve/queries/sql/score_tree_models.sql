SELECT collision_id, model,
       if(kind = 'boosted', 1 / (1 + exp(-2 * sum(tree_weight * leaf_value))), avg(leaf_value))
           AS probability,
       (probability > 0.5)::DOUBLE AS prediction
FROM reached_leaves
GROUP BY collision_id, model, kind
