SELECT mode, model, count(*) OVER (PARTITION BY mode, model) AS entry_count,
       roc_auc, entry_id, run_time
FROM typed_log
WHERE mode IS NOT NULL AND model IS NOT NULL AND roc_auc BETWEEN 0 AND 1
QUALIFY 1 = row_number() OVER (PARTITION BY mode, model ORDER BY roc_auc DESC, entry_id)
