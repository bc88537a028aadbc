-- One row per collision and feature; "finite" is the value if it is finite, otherwise null.
SELECT *, if(isfinite(value), value, NULL) AS finite
FROM collisions UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^f[0-9]+$')))
