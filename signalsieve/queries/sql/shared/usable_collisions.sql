-- Collisions that a model can learn from, with their side of the split and their sample bucket.
SELECT *,
       if(('0x' || md5(collision_id::VARCHAR)[1:8])::BIGINT % 100 < 20, 'test', 'train') AS split,
       ('0x' || md5(collision_id::VARCHAR)[9:16])::BIGINT % 100 AS sample_bucket
FROM scorable_collisions
WHERE label IN (0, 1)
