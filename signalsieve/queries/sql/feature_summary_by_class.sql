SELECT label, feature, count(finite) AS value_count,
       avg(finite) AS mean, stddev_samp(finite) AS std, min(finite) AS min, max(finite) AS max
FROM feature_values
GROUP BY label, feature
