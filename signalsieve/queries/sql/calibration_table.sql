SELECT run_id, model, least(9, floor(10 * score))::INT AS bin, count(*) AS row_count,
       avg(score) AS mean_score, avg(label) AS positive_share, avg((score - label) ** 2) AS brier
FROM scored_predictions
WHERE score BETWEEN 0 AND 1
GROUP BY run_id, model, bin
