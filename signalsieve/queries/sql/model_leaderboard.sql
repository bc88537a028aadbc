SELECT mode, model,
       count(*) AS run_count,
       max(roc_auc) AS best_roc_auc,
       avg(roc_auc) AS mean_roc_auc,
       first(entry_id ORDER BY roc_auc DESC, entry_id) AS best_entry_id,
       arg_max(roc_auc, entry_id) AS latest_roc_auc,
       (rank() OVER (PARTITION BY mode ORDER BY max(roc_auc) DESC))::INT AS place
FROM latest_entries
WHERE roc_auc BETWEEN 0 AND 1
GROUP BY mode, model
