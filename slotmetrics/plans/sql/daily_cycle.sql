WITH loaded AS (
    SELECT items.* REPLACE (due.account_id AS run_id, due.slot_pos AS slot_pos)
    FROM {{due_slots}} AS due
    JOIN {{recorded_answers}} AS answers USING (account_id, pid, request_day)
    JOIN {{items}} AS items ON items.run_id = answers.run_id AND items.slot_pos = answers.slot_pos
)
SELECT day, publisher, count(*) AS slot_count, {{report_totals}}
FROM (SELECT *, {{typed_columns}} FROM {{merged_facts}})
WHERE day >= DATE '2025-03-15'
GROUP BY day, publisher
