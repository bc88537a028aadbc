WITH kept AS (
    SELECT run_id, model, collision_id, label, probability[2] AS score,
           count(DISTINCT model) OVER (PARTITION BY run_id) AS members
    FROM predictions
    WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY run_id, model, collision_id ORDER BY scored_at DESC, score DESC, label DESC) = 1
), common AS (
    SELECT * FROM kept WHERE members > 1
    QUALIFY count(*) OVER (PARTITION BY run_id, collision_id, label = 1) = members
), contenders AS (
    SELECT run_id, model, label, score FROM common
    UNION ALL
    SELECT run_id, NULL, max(label),
           list_reduce(list(score ORDER BY score), lambda total, next: total + next) / count(*)
    FROM common
    GROUP BY run_id, collision_id
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM contenders
    WINDOW by_score AS (PARTITION BY run_id, model ORDER BY score)
), areas AS (
    SELECT run_id, model, count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n,
           (sum(label * mid_rank) - p * (p + 1) / 2) / nullif(p * n, 0) AS area
    FROM ranked
    GROUP BY run_id, model
)
SELECT run_id, count(model)::INT AS member_count, max(p + n) AS row_count,
       max(area) FILTER (model IS NULL) AS blend_roc_auc,
       first(model ORDER BY area DESC, model) FILTER (model IS NOT NULL) AS best_model,
       max(area) FILTER (model IS NOT NULL) AS best_roc_auc
FROM areas
WHERE area IS NOT NULL
GROUP BY run_id
