WITH scaler AS (
    SELECT feature, stddev_samp(value) AS std
    FROM usable_values
    WHERE sample_bucket < 20
    GROUP BY feature
    HAVING min(value) < max(value)
), scaled AS (
    SELECT collision_id, split, label, feature, coalesce(value / std, 0) AS value
    FROM usable_values LEFT JOIN scaler USING (feature)
)
SELECT *
FROM scaled
PIVOT (first(value) FOR feature IN ('f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8', 'f9', 'f10',
                                    'f11', 'f12', 'f13', 'f14', 'f15', 'f16', 'f17', 'f18'))
