SELECT
    run_id, arg_min(account_id, slot_pos) AS account_id, strftime(min(started), '%Y-%m-%d %H:%M:%S') AS execution_time,
    count(DISTINCT slot_pos) AS response_count,
    coalesce('failed: ' || arg_min(error, slot_pos) FILTER (error IS NOT NULL), 'ok') AS status
FROM responses
GROUP BY run_id
