-- The ROC area follows from the sum of class 1's mid-ranks.
WITH ranked AS (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
    FROM scored_predictions UNPIVOT (value FOR kind IN (score, raw_score))
    WHERE isfinite(value)
    WINDOW by_value AS (PARTITION BY run_id, model, kind ORDER BY value)
), areas AS (
    SELECT run_id, model, kind, count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n,
           (sum(label * mid_rank) - p * (p + 1) / 2) / nullif(p * n, 0) AS area
    FROM ranked
    GROUP BY run_id, model, kind
)
SELECT run_id, model, max(p) AS positive_rows, max(n) AS negative_rows,
       max(area) FILTER (kind = 'score') AS roc_auc,
       max(area) FILTER (kind = 'raw_score') AS raw_roc_auc
FROM areas
GROUP BY run_id, model
