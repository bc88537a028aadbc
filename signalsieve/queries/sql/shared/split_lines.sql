-- Each line's trimmed fields, and the same as numbers where they are such.
SELECT *,
       trim(line_text, ' ') = '' AS is_blank,
       [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS fields,
       [if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity'),
           try_cast(field AS DOUBLE), NULL)
        FOR field IN fields] AS numbers
FROM raw_lines
