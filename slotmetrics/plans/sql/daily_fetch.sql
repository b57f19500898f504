SELECT
    account_id, due.slot_pos, pid, request_day,
    to_json({ds: request_day, pid: pid, type: 'rtb', mediaClick: '1', mediaCost: '1', mediaPV: '1'})::VARCHAR
        AS payload,
    body, if(run_id IS NULL, 'no answer', error) AS error
FROM (SELECT *, DATE '2025-04-13' AS request_day FROM slots) AS due
LEFT JOIN {{recorded_answers}} USING (account_id, pid, request_day)
