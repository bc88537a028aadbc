SELECT *,
       [if(scales[j] = 0, 0, weights[j] * (features[j] - centers[j]) / scales[j])
        FOR j IN generate_series(1, 18)] AS terms,
       intercept + list_sum(terms) AS margin
FROM scorable_collisions, linear_models
