SELECT field_no, if(field_no = 1, 'label', 'f' || (field_no - 1)) AS column_name
FROM generate_series(1, 19) AS t(field_no)
