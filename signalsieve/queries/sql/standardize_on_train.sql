WITH scaler AS (
    SELECT feature, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS std
    FROM usable_values
    WHERE split = 'train'
    GROUP BY feature
), scaled AS (
    SELECT collision_id, split, label, feature, (value - mean) / std AS value
    FROM usable_values JOIN scaler USING (feature)
)
SELECT *
FROM scaled
PIVOT (first(value) FOR feature IN ('f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8', 'f9', 'f10',
                                    'f11', 'f12', 'f13', 'f14', 'f15', 'f16', 'f17', 'f18'))
