SELECT delivery_id, file_name,
       count(line_id) AS line_count,
       coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS size_bytes,
       len(string_split(trim(arg_min(line_text, line_id), ' '), ','))::INT AS first_width,
       string_split(trim(arg_min(line_text, line_id), ' '), ',')[1] AS first_label,
       CASE WHEN ends_with(file_name, '.part') THEN 'unfinished'
            WHEN line_count = 0 THEN 'missing'
            WHEN first_width <> 19 THEN 'wrong_width'
            ELSE 'ok' END AS status
FROM deliveries LEFT JOIN raw_lines USING (delivery_id)
GROUP BY delivery_id, file_name
