-- The stored facts, then the accepted items of a relation named loaded, with the next free ids.
(
    SELECT * FROM slot_facts
    UNION ALL
    SELECT
        (SELECT coalesce(max(id), 0) FROM slot_facts) + row_number() OVER (ORDER BY run_id, slot_pos, item_pos),
        ds, pid, slot_name, requests, rate, impressions, clicks, revenue, epoch(date_trunc('second', landed_at))::BIGINT
    FROM loaded
    WHERE verdict = 'accepted'
)
