WITH classes AS (
    SELECT run_id, model, class,
           count(*) FILTER (label = class) AS support,
           count(*) FILTER (label = class AND prediction = class) AS correct,
           coalesce(correct / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM decided_predictions, (VALUES (0), (1)) AS t(class)
    GROUP BY run_id, model, class
)
SELECT run_id, model, sum(support)::BIGINT AS row_count, sum(correct) / row_count AS accuracy,
       sum(support * p) / row_count AS weighted_precision,
       sum(support * r) / row_count AS weighted_recall,
       sum(support * f1) / row_count AS f1_weighted,
       sum(class * f1) AS f1_binary
FROM classes
GROUP BY run_id, model
