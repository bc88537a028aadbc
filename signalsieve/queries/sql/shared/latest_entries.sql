SELECT *
FROM typed_log
WHERE run_time IS NOT NULL AND mode IS NOT NULL AND model IS NOT NULL
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY run_time, mode, model)
