SELECT *
FROM decided_predictions
QUALIFY 1 = row_number() OVER (PARTITION BY run_id, model, collision_id
                               ORDER BY scored_at DESC, prediction DESC, label DESC)
