SELECT collision_id, label, list_value(*COLUMNS('^f[0-9]+$')) AS features
FROM collisions
WHERE NOT isnan(COLUMNS('^f[0-9]+$'))
