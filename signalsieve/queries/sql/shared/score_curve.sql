-- One point per distinct score, with the rows that score at least as much and the class totals.
SELECT DISTINCT run_id, model, score,
       (sum((label = 1)::INT) OVER passing)::BIGINT AS tp,
       (sum((label = 0)::INT) OVER passing)::BIGINT AS fp,
       (sum((label = 1)::INT) OVER whole)::BIGINT AS positives,
       (sum((label = 0)::INT) OVER whole)::BIGINT AS negatives
FROM scored_predictions
WINDOW whole AS (PARTITION BY run_id, model),
       passing AS (PARTITION BY run_id, model ORDER BY score DESC)
