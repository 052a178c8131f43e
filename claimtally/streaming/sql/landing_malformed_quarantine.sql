SELECT feed, file_path, modified_at, line_text FROM landing_lines WHERE NOT is_record
