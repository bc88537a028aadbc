SELECT sheet, entry_id, label, feature, measure, number AS value
FROM (
    SELECT 'model_metrics' AS sheet, *
    FROM (SELECT * EXCLUDE (run_time, mode, model) FROM typed_log)
    UNPIVOT INCLUDE NULLS (number FOR measure IN (COLUMNS(* EXCLUDE entry_id)))
    UNION ALL BY NAME
    SELECT 'data_quality' AS sheet, *
    FROM (SELECT label, count(*)::DOUBLE AS count, count(*) / sum(count(*)) OVER () AS percent
          FROM collisions
          GROUP BY label)
    UNPIVOT (number FOR measure IN (count, percent))
    UNION ALL BY NAME
    SELECT 'feature_summary_overall' AS sheet, *
    FROM (SELECT feature, avg(finite) AS mean, stddev_samp(finite) AS std,
                 min(finite) AS min, max(finite) AS max
          FROM feature_names LEFT JOIN feature_values USING (feature)
          GROUP BY feature)
    UNPIVOT INCLUDE NULLS (number FOR measure IN (mean, std, min, max))
    UNION ALL BY NAME
    SELECT 'feature_summary_by_class' AS sheet, *
    FROM (SELECT label, feature, avg(finite) AS mean, stddev_samp(finite) AS std
          FROM feature_values
          GROUP BY label, feature)
    UNPIVOT INCLUDE NULLS (number FOR measure IN (mean, std))
)
