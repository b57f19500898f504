SELECT
    epoch(TIMESTAMP '2025-04-14 12:15:00')::BIGINT * 1000000000 + dense_rank() OVER (ORDER BY account_id) - 1 AS run_id,
    slot_pos, account_id, TIMESTAMP '2025-04-14 12:15:00' AS started, request_day, pid,
    to_json({ds: request_day, pid: pid, type: 'rtb', mediaClick: '1', mediaCost: '1', mediaPV: '1'})::VARCHAR AS payload
FROM {{due_slots}}
