WITH scores AS (
    SELECT model, label, margin AS score FROM linear_margins
    UNION ALL
    SELECT model, label, if(kind = 'boosted', sum(tree_weight * leaf_value), avg(leaf_value) - 0.5)
    FROM reached_leaves
    GROUP BY collision_id, label, model, kind
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scores
    WHERE label IN (0, 1)
    WINDOW by_score AS (PARTITION BY model ORDER BY score)
)
SELECT model, count(label) AS row_count, avg(((score > 0) = (label = 1))::INT) AS accuracy,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
FROM (SELECT model FROM linear_models UNION SELECT model FROM tree_nodes)
LEFT JOIN ranked USING (model)
GROUP BY model
