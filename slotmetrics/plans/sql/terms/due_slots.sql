-- What the settings ask to be fetched on 2025-04-14.
(
    SELECT account_id, slot_pos, pid, DATE '2025-04-14' - coalesce(days_back, 1) AS request_day
    FROM {{slot_lists}}
    LEFT JOIN (SELECT account_id, arg_max(days_back, turn) AS days_back FROM {{posts}} GROUP BY ALL) USING (account_id)
)
