SELECT collision_id, model, margin, 1 / (1 + exp(-margin)) AS probability,
       (margin > 0)::DOUBLE AS prediction
FROM linear_margins
