SELECT label, COLUMNS('^f[0-9]+$') FROM collisions
