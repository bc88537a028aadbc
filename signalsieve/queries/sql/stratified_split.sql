SELECT collision_id, label,
       if(row_number() OVER (PARTITION BY label ORDER BY md5(collision_id::VARCHAR), collision_id)
              <= round(count(*) OVER (PARTITION BY label) / 5),
          'test', 'train') AS split
FROM collisions
WHERE label IN (0, 1)
