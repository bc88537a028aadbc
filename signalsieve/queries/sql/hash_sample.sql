SELECT collision_id,
       row_number() OVER (ORDER BY md5(collision_id::VARCHAR), collision_id) AS sample_position,
       label, COLUMNS('^f[0-9]+$')
FROM collisions
QUALIFY sample_position <= 200000
