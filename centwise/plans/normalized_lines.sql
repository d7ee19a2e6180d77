SELECT line_id, lower(regexp_replace(value, '[^a-zA-Z0-9 ]', '', 'g')) AS normalized FROM text_lines
