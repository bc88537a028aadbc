SELECT label, count(*) AS row_count, (sum(count(*)) OVER ())::BIGINT AS total_rows,
       row_count / total_rows AS fraction
FROM collisions
GROUP BY label
