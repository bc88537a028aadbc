SELECT model,
       count(*) FILTER (mode = 'sample') AS sample_runs,
       count(*) FILTER (mode = 'full') AS full_runs,
       avg(roc_auc) FILTER (mode = 'sample') AS sample_roc_auc,
       avg(roc_auc) FILTER (mode = 'full') AS full_roc_auc,
       median(train_seconds) FILTER (mode = 'full')
           / median(train_seconds) FILTER (mode = 'sample') AS time_ratio
FROM latest_entries
WHERE roc_auc BETWEEN 0 AND 1 AND train_seconds > 0 AND mode IN ('sample', 'full')
GROUP BY model
