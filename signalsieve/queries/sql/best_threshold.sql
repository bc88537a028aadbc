SELECT run_id, model, score AS threshold, tp, fp, positives - tp AS fn,
       2 * tp / (2 * tp + fp + fn) AS f1_binary
FROM score_curve
WHERE positives > 0
QUALIFY 1 = row_number() OVER (PARTITION BY run_id, model
                               ORDER BY (tp::HUGEINT << 80) // (tp + fp + positives) DESC, score DESC)
