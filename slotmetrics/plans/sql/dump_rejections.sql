SELECT dump_id, line_no, reason, line_text FROM {{backup_lines}} WHERE reason IS NOT NULL
