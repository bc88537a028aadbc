SELECT model, batch_id,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       (tp + tn) / count(*) AS accuracy,
       sum(tp + tn) OVER whole / sum(count(*)) OVER whole AS model_accuracy
FROM decided_predictions
LEFT JOIN (SELECT collision_id, batch_id FROM collisions) USING (collision_id)
GROUP BY model, batch_id
WINDOW whole AS (PARTITION BY model)
