SELECT account_id, string_agg(pid, chr(10) ORDER BY slot_pos) AS list_text, count(*) AS entry_count
FROM slots
GROUP BY account_id
