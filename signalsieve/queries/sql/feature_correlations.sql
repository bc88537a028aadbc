WITH pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           measurement[a.field_no] AS x, measurement[b.field_no] AS y
    FROM declared_columns AS a
    JOIN declared_columns AS b ON a.field_no < b.field_no
    LEFT JOIN (SELECT list_prepend(label, features) AS measurement FROM usable_collisions) ON true
)
SELECT column_a, column_b, count(x) AS row_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY column_a, column_b
