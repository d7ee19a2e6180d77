SELECT line_id, arrived_at, value FROM text_lines
