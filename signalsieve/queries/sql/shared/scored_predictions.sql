SELECT run_id, model, label, probability[2] AS score, raw_prediction[2] AS raw_score
FROM predictions
WHERE label IN (0, 1) AND isfinite(probability[2])
