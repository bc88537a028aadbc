SELECT entry_id, run_time, mode, model,
       if(regexp_full_match(COLUMNS(* EXCLUDE (entry_id, run_time, mode, model)),
                            ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(COLUMNS(* EXCLUDE (entry_id, run_time, mode, model)) AS DOUBLE)),
          try_cast(COLUMNS(* EXCLUDE (entry_id, run_time, mode, model)) AS DOUBLE), NULL)
FROM run_log
