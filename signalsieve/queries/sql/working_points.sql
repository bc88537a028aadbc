SELECT run_id, model, rejection,
       min(score) FILTER (curve.fp * rejection <= negatives) AS threshold,
       coalesce(arg_min(curve.tp, score) FILTER (curve.fp * rejection <= negatives), 0) AS tp,
       coalesce(arg_min(curve.fp, score) FILTER (curve.fp * rejection <= negatives), 0) AS fp,
       coalesce(max(curve.tp) FILTER (curve.fp * rejection <= negatives), 0) / positives AS tpr
FROM score_curve AS curve, (VALUES (10), (100), (1000)) AS t(rejection)
WHERE positives > 0 AND negatives > 0
GROUP BY run_id, model, rejection, positives
