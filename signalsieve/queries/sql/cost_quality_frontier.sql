WITH timed AS (
    SELECT entry_id, mode, model, train_seconds, roc_auc
    FROM latest_entries
    WHERE roc_auc BETWEEN 0 AND 1 AND train_seconds > 0
)
SELECT *
FROM timed AS run
WHERE NOT EXISTS (
    FROM timed AS other
    WHERE other.mode = run.mode
      AND other.train_seconds <= run.train_seconds AND other.roc_auc >= run.roc_auc
      AND (other.train_seconds < run.train_seconds OR other.roc_auc > run.roc_auc)
)
