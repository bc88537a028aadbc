-- The ROC area follows from the sum of class 1's mid-ranks.
WITH ranked AS (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
    FROM labelled_values
    WINDOW by_value AS (PARTITION BY feature ORDER BY value)
), classes AS (
    SELECT feature, label, count(*) AS n, avg(value) AS mean, sum(mid_rank) AS rank_sum,
           if(min(value) < max(value), 1, 0) * var_samp(value) AS variance
    FROM ranked
    GROUP BY feature, label
)
SELECT names.feature, coalesce(s.n, 0) AS positive_rows, coalesce(b.n, 0) AS negative_rows,
       (s.mean - b.mean) / nullif(sqrt((s.variance + b.variance) / 2), 0) AS effect_size,
       (s.rank_sum - s.n * (s.n + 1) / 2) / (s.n * b.n) AS roc_auc
FROM feature_names AS names
LEFT JOIN classes AS s ON s.feature = names.feature AND s.label = 1
LEFT JOIN classes AS b ON b.feature = names.feature AND b.label = 0
