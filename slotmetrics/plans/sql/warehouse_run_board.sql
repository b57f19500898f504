WITH answers AS (
    SELECT 'landed' AS source, run_id, slot_pos, account_id, started, landed_at, error FROM responses
    UNION ALL
    SELECT
        'cycle', NULL, due.slot_pos, account_id, TIMESTAMP '2025-04-14 12:15:00', TIMESTAMP '2025-04-14 12:15:00',
        if(run_id IS NULL, 'no answer', error)
    FROM {{due_slots}} AS due
    LEFT JOIN {{recorded_answers}} USING (account_id, pid, request_day)
), runs AS (
    SELECT
        source, run_id, arg_min(account_id, slot_pos) AS account_id, max(landed_at) AS finished,
        strftime(min(started), '%Y-%m-%d %H:%M:%S') AS execution_time, count(DISTINCT slot_pos) AS response_count,
        coalesce('failed: ' || arg_min(error, slot_pos) FILTER (error IS NOT NULL), 'ok') AS status
    FROM answers
    GROUP BY source, run_id, coalesce(run_id, answers.account_id)
), newest AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY finished DESC, run_id DESC NULLS LAST) <= 10
)
SELECT
    account_id, (row_number() OVER (PARTITION BY account_id ORDER BY finished, run_id NULLS FIRST) - 1)::INT AS pos,
    source, run_id, execution_time, response_count, status
FROM newest
