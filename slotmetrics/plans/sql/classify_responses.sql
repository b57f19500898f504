SELECT run_id, slot_pos, pid, status, error_code, len(items)::INT AS item_count FROM {{answers}}
