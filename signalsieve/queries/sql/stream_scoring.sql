SELECT collision_id, model, batch_id, 1 / (1 + exp(-margin)) AS probability
FROM linear_margins
WHERE margin > 0
