SELECT
    account_id, last(status = 'not_logged_in' ORDER BY run_id, slot_pos) AS needs_login, max(run_id) AS last_run_id,
    max(started) FILTER (status = 'not_logged_in') AS last_refused,
    max(started) FILTER (status <> 'not_logged_in') AS last_served
FROM {{answers}}
WHERE well_formed
GROUP BY account_id
