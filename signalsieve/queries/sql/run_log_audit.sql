WITH texts AS (
    SELECT entry_id, column_name, trim(field, ' ') AS field
    FROM (SELECT * FROM run_log WHERE run_time IS DISTINCT FROM 'run_time')
    UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE entry_id)))
), numbers AS (
    SELECT entry_id, column_name, number
    FROM typed_log
    UNPIVOT (number FOR column_name IN (COLUMNS(* EXCLUDE (entry_id, run_time, mode, model))))
), checked AS (
    SELECT entry_id, column_name,
           CASE WHEN field IS NULL OR field = '' THEN 'missing'
                WHEN column_name = 'run_time' AND (
                    NOT regexp_full_match(field, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                    OR field LIKE '0000%'
                    OR try_strptime(field, '%Y-%m-%dT%H:%M:%S') IS NULL) THEN 'bad_time'
                WHEN column_name IN ('run_time', 'mode', 'model') THEN NULL
                WHEN number IS NULL THEN 'not_a_number'
                WHEN number < 0 OR number > 1 AND column_name <> 'train_seconds' THEN 'out_of_range'
                WHEN column_name = 'weighted_recall' AND accuracy BETWEEN 0 AND 1
                     AND abs(number - accuracy) > 1e-5 THEN 'differs_from_accuracy'
           END AS problem
    FROM texts LEFT JOIN numbers USING (entry_id, column_name) JOIN typed_log USING (entry_id)
)
SELECT * FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT entry_id, 'run_time', 'header' FROM run_log WHERE run_time = 'run_time'
