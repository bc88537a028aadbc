WITH shares AS (
    SELECT column_name, split, value,
           sum((split = 'train')::INT) OVER at_most
               / nullif(sum((split = 'train')::INT) OVER whole, 0) AS train_share,
           sum((split = 'test')::INT) OVER at_most
               / nullif(sum((split = 'test')::INT) OVER whole, 0) AS test_share
    FROM usable_collisions UNPIVOT (value FOR column_name IN (COLUMNS('^(label|f[0-9]+)$')))
    WINDOW whole AS (PARTITION BY column_name), at_most AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name,
       count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'test') AS test_rows,
       avg(value) FILTER (split = 'train') AS train_mean,
       avg(value) FILTER (split = 'test') AS test_mean,
       max(abs(train_share - test_share)) AS max_gap
FROM declared_columns LEFT JOIN shares USING (column_name)
GROUP BY column_name
