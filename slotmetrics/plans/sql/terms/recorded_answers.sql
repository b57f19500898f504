-- The latest recorded response for each account, slot and day.
(
    SELECT * FROM responses
    QUALIFY row_number() OVER (PARTITION BY account_id, pid, request_day ORDER BY run_id DESC, slot_pos DESC) = 1
)
