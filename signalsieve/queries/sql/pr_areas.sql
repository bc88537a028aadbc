WITH steps AS (
    SELECT *, tp / (tp + fp) AS height,
           coalesce(lag(tp / (tp + fp)) OVER down, height) AS height_before,
           (tp - lag(tp, 1, 0) OVER down) / nullif(positives, 0) AS width
    FROM score_curve
    WINDOW down AS (PARTITION BY run_id, model ORDER BY score DESC)
)
SELECT run_id, model, positives + negatives AS row_count, positives AS positive_rows,
       sum(width * (height + height_before) / 2) AS pr_auc, sum(width * height) AS average_precision
FROM steps
GROUP BY run_id, model, positives, negatives
