SELECT run_id, model, collision_id, probability[2] AS score
FROM predictions
WHERE isfinite(score) AND score BETWEEN 0 AND 1
QUALIFY 1 = row_number() OVER (PARTITION BY run_id, model, collision_id
                               ORDER BY scored_at DESC, score DESC)
