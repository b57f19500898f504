WITH by_answer AS (
    SELECT run_id, count(*) AS response_count, count(*) FILTER (status = 'ok') AS ok_responses, count(error) AS errors
    FROM {{answers}}
    GROUP BY run_id
), by_item AS (
    SELECT
        run_id, count(*) FILTER (verdict = 'accepted') AS accepted, count(*) FILTER (verdict <> 'accepted') AS rejected,
        count(*) FILTER (verdict = 'accepted' AND (pid <> requested_pid OR {{day}} <> request_day)) AS stray
    FROM {{items}}
    GROUP BY run_id
)
SELECT
    run_id, response_count, ok_responses, coalesce(accepted, 0) AS accepted_items,
    coalesce(rejected, 0) AS rejected_items, coalesce(stray, 0) AS stray_items,
    errors = 0 AND accepted_items = 0 AS silent_failure
FROM by_answer LEFT JOIN by_item USING (run_id)
