WITH calendar AS (
    SELECT account_id, unnest(generate_series(min(started)::DATE, DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS run_date
    FROM run_log
    GROUP BY account_id
), scheduled AS (
    SELECT account_id, started::DATE AS run_date, bool_or(status = 'ok') AS succeeded
    FROM run_log
    WHERE started::TIME >= TIME '12:15:00' AND started::TIME < TIME '12:30:00'
    GROUP BY ALL
)
SELECT account_id, run_date, if(succeeded IS NULL, 'no_run', 'failed') AS reason, (
    SELECT min(started) FROM run_log
    WHERE run_log.account_id = calendar.account_id AND status = 'ok' AND started >= calendar.run_date + TIME '12:30:00'
) AS next_success
FROM calendar LEFT JOIN scheduled USING (account_id, run_date)
WHERE succeeded IS NOT true
