SELECT run_id, model, cell.label, cell.prediction,
       count(*) FILTER (used.label = cell.label AND used.prediction = cell.prediction) AS row_count,
       row_count / nullif(count(*) FILTER (used.label = cell.label), 0) AS share_of_label
FROM decided_predictions AS used,
     (VALUES (0e0, 0e0), (0e0, 1e0), (1e0, 0e0), (1e0, 1e0)) AS cell(label, prediction)
GROUP BY run_id, model, cell.label, cell.prediction
