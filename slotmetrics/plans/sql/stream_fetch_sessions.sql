WITH marked AS (
    SELECT
        *, started > lag(started) OVER (PARTITION BY account_id ORDER BY started) + INTERVAL 15 MINUTES AS after_pause
    FROM run_log
)
SELECT
    account_id, min(started) AS first_started, max(started) AS last_started, count(*) AS run_count,
    count(*) FILTER (status <> 'ok') AS failed_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY started) AS burst FROM marked)
GROUP BY account_id, burst
