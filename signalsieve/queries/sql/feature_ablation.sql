-- A term is linear in its feature, so the term of the mean is the mean of the terms.
WITH margins AS (
    SELECT model, feature, (1 - 2 * label) * margin AS base,
           (1 - 2 * label) * (margin - terms[feature_no]
               + avg(terms[feature_no]) OVER (PARTITION BY model, feature)) AS ablated
    FROM linear_margins, feature_names
    WHERE label IN (0, 1)
)
SELECT model, feature,
       avg(greatest(base, 0) + ln(1 + exp(-abs(base)))) AS base_log_loss,
       avg(greatest(ablated, 0) + ln(1 + exp(-abs(ablated)))) AS ablated_log_loss
FROM margins
GROUP BY model, feature
