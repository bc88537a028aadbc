SELECT delivery_id, column_name,
       count(*) FILTER (field_no > len(fields)) AS absent_count,
       count(*) FILTER (fields[field_no] = '') AS empty_count,
       count(*) FILTER (fields[field_no] <> '' AND numbers[field_no] IS NULL) AS unreadable_count,
       count(*) FILTER (isnan(numbers[field_no])) AS nan_count,
       count(*) FILTER (isinf(numbers[field_no])) AS infinite_count,
       count(*) FILTER (isfinite(numbers[field_no])) AS finite_count
FROM split_lines, declared_columns
WHERE NOT is_blank
GROUP BY delivery_id, column_name
