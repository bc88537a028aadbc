WITH outcomes AS (
    SELECT batch_id, label, list_value(*COLUMNS('^f[0-9]+$')) AS features,
           CASE WHEN list_count(features) < 18 THEN 'null'
                WHEN list_bool_or([isnan(x) FOR x IN features]) THEN 'nan'
                WHEN list_bool_or([isinf(x) FOR x IN features]) THEN 'infinite'
                WHEN label IN (0, 1) THEN 'kept'
                ELSE 'bad_label' END AS outcome
    FROM collisions
)
SELECT batch_id,
       count(*) AS row_count,
       count(*) FILTER (outcome = 'null') AS null_rows,
       count(*) FILTER (outcome = 'nan') AS nan_rows,
       count(*) FILTER (outcome = 'infinite') AS infinite_rows,
       count(*) FILTER (outcome = 'bad_label') AS bad_label_rows,
       count(*) FILTER (outcome = 'kept') AS kept_rows,
       avg(label) FILTER (outcome = 'kept') AS kept_positive_share
FROM outcomes
GROUP BY batch_id
