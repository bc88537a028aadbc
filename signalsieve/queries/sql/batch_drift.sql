WITH whole AS (
    SELECT feature, avg(finite) AS table_mean,
           if(min(finite) < max(finite), stddev_samp(finite), NULL) AS table_std
    FROM feature_values
    GROUP BY feature
)
SELECT batch_id, feature, count(finite) AS value_count, avg(finite) AS mean,
       (avg(finite) - table_mean) / table_std AS shift,
       count(finite) >= 2 AND min(finite) = max(finite) AS is_stuck
FROM feature_values JOIN whole USING (feature)
GROUP BY batch_id, feature, table_mean, table_std
