SELECT collision_id, split, sample_bucket, label, feature, value
FROM usable_collisions UNPIVOT (value FOR feature IN (COLUMNS('^f[0-9]+$')))
