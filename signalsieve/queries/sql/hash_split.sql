SELECT collision_id, label,
       (('0x' || md5(collision_id::VARCHAR)[1:8])::BIGINT % 100)::INT AS bucket,
       if(bucket < 20, 'test', 'train') AS split
FROM collisions
