SELECT model, batch_id,
       (row_number() OVER (PARTITION BY model, batch_id ORDER BY margin DESC, collision_id))::INT
           AS place,
       collision_id, label, margin
FROM linear_margins
QUALIFY place <= 10
