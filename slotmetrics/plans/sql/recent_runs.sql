SELECT
    account_id, (row_number() OVER (PARTITION BY account_id ORDER BY seq) - 1)::INT AS pos, seq,
    strftime(started, '%Y-%m-%d %H:%M:%S') AS execution_time, status
FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) <= 10)
