SELECT
    account_id, count(*) AS total_runs, (count(*) FILTER (shown))::INT AS board_runs,
    (count(*) FILTER (shown AND status <> 'ok'))::INT AS board_failures, min(seq) FILTER (shown) AS oldest_seq,
    arg_max(status, seq) AS last_status, strftime(arg_max(started, seq), '%Y-%m-%d %H:%M:%S') AS last_time
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) <= 10 AS shown FROM run_log)
GROUP BY account_id
