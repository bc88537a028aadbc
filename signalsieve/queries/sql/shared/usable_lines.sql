SELECT line_id, delivery_id, label, COLUMNS('^f[0-9]+$')
FROM typed_lines
WHERE len(fields) = 19 AND label IN (0, 1) AND isfinite(COLUMNS('^f[0-9]+$'))
