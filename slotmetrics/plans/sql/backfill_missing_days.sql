WITH wanted AS (
    SELECT DISTINCT account_id, pid, DATE '2025-04-14' - unnest(range(1, 31))::INT AS request_day
    FROM {{slot_lists}}
    WHERE pid <> ''
), sent AS (
    SELECT * FROM wanted ANTI JOIN (SELECT pid, {{day}} AS request_day FROM slot_facts) USING (pid, request_day)
), loaded AS (
    SELECT DISTINCT items.pid, {{day}} AS request_day, true AS filled
    FROM sent
    JOIN {{recorded_answers}} USING (account_id, pid, request_day)
    JOIN {{items}} AS items USING (run_id, slot_pos)
    WHERE verdict = 'accepted'
)
SELECT request_day, count(*) AS request_count, count(*) - count(filled) AS still_missing
FROM sent LEFT JOIN loaded USING (pid, request_day)
GROUP BY request_day
