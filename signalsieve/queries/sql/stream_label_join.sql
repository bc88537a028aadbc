SELECT DISTINCT run_id, model, collision_id, prediction, collisions.label, batch_id,
       prediction = collisions.label AS is_correct
FROM predictions JOIN collisions USING (collision_id)
WHERE predictions.label IS NULL AND prediction IN (0, 1) AND collisions.label IN (0, 1)
