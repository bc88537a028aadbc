SELECT run_id, model, score, tp, fp,
       tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr,
       tp / (tp + fp) AS "precision"
FROM score_curve
