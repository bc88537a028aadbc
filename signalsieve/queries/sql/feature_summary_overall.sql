SELECT feature,
       count(collision_id) - count(value) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count,
       count(finite) AS finite_count,
       avg(finite) AS mean, stddev_samp(finite) AS std, min(finite) AS min, max(finite) AS max
FROM feature_names LEFT JOIN feature_values USING (feature)
GROUP BY feature
