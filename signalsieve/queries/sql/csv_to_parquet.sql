SELECT label, COLUMNS('^f[0-9]+$') FROM typed_lines WHERE NOT is_blank
