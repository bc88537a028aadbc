SELECT recorded_at::DATE AS as_of, feature,
       count(finite) OVER so_far AS value_count,
       avg(finite) OVER so_far AS mean,
       stddev_samp(finite) OVER so_far AS std,
       min(finite) OVER so_far AS min,
       max(finite) OVER so_far AS max
FROM feature_values
WHERE recorded_at IS NOT NULL
WINDOW so_far AS (PARTITION BY feature ORDER BY recorded_at::DATE)
QUALIFY 1 = row_number() OVER (PARTITION BY feature, recorded_at::DATE)
