WITH cuts AS (
    SELECT DISTINCT feature, value AS cut, count(*) OVER whole AS row_count,
           sum((label = 0)::INT) OVER at_most + sum((label = 1)::INT) OVER whole
               - sum((label = 1)::INT) OVER at_most AS correct_above
    FROM labelled_values
    WINDOW whole AS (PARTITION BY feature), at_most AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, cut, direction, row_count,
       if(direction = 'above', correct_above, row_count - correct_above)::BIGINT AS correct_rows,
       correct_rows / row_count AS accuracy
FROM cuts, (VALUES ('above'), ('at_most')) AS directions(direction)
QUALIFY 1 = row_number() OVER (PARTITION BY feature ORDER BY correct_rows DESC, cut, direction)
