WITH faults AS (
    SELECT *,
           [j FOR j IN range(1, 20) IF fields[j] <> '' AND numbers[j] IS NULL][1] AS first_junk,
           [j FOR j IN range(2, 20) IF fields[j] = ''][1] AS first_empty,
           [j FOR j IN range(2, 20) IF NOT isfinite(numbers[j])][1] AS first_non_finite,
           CASE WHEN is_blank THEN ('blank', NULL)
                WHEN len(fields) <> 19 THEN ('wrong_width', NULL)
                WHEN first_junk IS NOT NULL THEN ('not_a_number', first_junk)
                WHEN numbers[1] IS NULL OR numbers[1] NOT IN (0, 1) THEN ('bad_label', 1)
                WHEN first_empty IS NOT NULL THEN ('missing_feature', first_empty)
                WHEN first_non_finite IS NOT NULL THEN ('non_finite_feature', first_non_finite)
           END::STRUCT(reason VARCHAR, field_no BIGINT) AS fault
    FROM split_lines
)
SELECT line_id, delivery_id, len(fields)::INT AS field_count, fault.reason, column_name
FROM faults LEFT JOIN declared_columns ON field_no = fault.field_no
WHERE fault IS NOT NULL
