WITH judged AS (
    SELECT run_id, model, collision_id,
           count(DISTINCT collision_id) OVER (PARTITION BY run_id) AS in_run,
           CASE WHEN batch_id IS NULL THEN 'unknown'
                WHEN (len(probability) = 2
                      AND probability[1] BETWEEN 0 AND 1 AND probability[2] BETWEEN 0 AND 1
                      AND abs(probability[1] + probability[2] - 1) <= 1e-6) IS NOT TRUE
                    THEN 'bad_probability'
                WHEN prediction IS DISTINCT FROM (probability[2] > 0.5)::DOUBLE THEN 'bad_prediction'
                WHEN (predictions.label IN (0, 1)) IS NOT TRUE THEN 'unlabelled'
                WHEN predictions.label IS DISTINCT FROM collisions.label THEN 'wrong_label'
           END AS reason
    FROM predictions LEFT JOIN collisions USING (collision_id)
)
SELECT run_id, model, count(*) AS row_count, count(DISTINCT collision_id) AS collision_count,
       max(in_run) - collision_count AS missing_collisions,
       count(*) FILTER (reason = 'unknown') AS unknown_rows,
       count(*) FILTER (reason = 'bad_probability') AS bad_probability_rows,
       count(*) FILTER (reason = 'bad_prediction') AS bad_prediction_rows,
       count(*) FILTER (reason = 'unlabelled') AS unlabelled_rows,
       count(*) FILTER (reason = 'wrong_label') AS wrong_label_rows,
       count(*) FILTER (reason IS NULL) AS sound_rows
FROM judged
GROUP BY run_id, model
