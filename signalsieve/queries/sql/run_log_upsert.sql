SELECT * FROM latest_entries WHERE run_time <> 'run_time'
