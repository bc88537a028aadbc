WITH ranged AS (
    SELECT *, min(value) OVER whole AS range_min, max(value) OVER whole AS range_max
    FROM labelled_values
    WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, label,
       if(range_max = range_min, 0,
          least(31, floor(32 * (value - range_min) / (range_max - range_min))))::INT AS bin,
       range_min, range_max, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY feature, label) AS share
FROM ranged
GROUP BY feature, label, bin, range_min, range_max
