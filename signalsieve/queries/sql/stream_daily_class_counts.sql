SELECT recorded_at::DATE AS recorded_on,
       count(*) FILTER (label = 0) AS negative_rows,
       count(*) FILTER (label = 1) AS positive_rows,
       count(*) - negative_rows - positive_rows AS other_rows,
       avg(label) FILTER (label IN (0, 1)) AS positive_share
FROM collisions
GROUP BY recorded_on
