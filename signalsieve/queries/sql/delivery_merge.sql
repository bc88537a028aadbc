WITH newest AS (
    SELECT delivery_id, file_name
    FROM deliveries
    WHERE NOT ends_with(file_name, '.part')
    QUALIFY 1 = row_number() OVER (PARTITION BY file_name
                                   ORDER BY delivered_at DESC, delivery_id DESC)
)
SELECT line_id, delivery_id, file_name, label, COLUMNS('^f[0-9]+$')
FROM usable_lines JOIN newest USING (delivery_id)
