SELECT run_id, model,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       (tp + tn) / count(*) AS accuracy
FROM valid_verdicts
GROUP BY run_id, model
