-- Collisions with only finite features, which are also given as a list.
SELECT *, list_value(*COLUMNS('^f[0-9]+$')) AS features
FROM collisions
WHERE isfinite(COLUMNS('^f[0-9]+$'))
