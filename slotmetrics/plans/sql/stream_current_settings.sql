SELECT
    account_id, arg_max(slot_text, turn) AS slot_text, coalesce(arg_max(days_back, turn), 1) AS days_back,
    coalesce(arg_max(array_to_string(addresses, ', '), turn), 'reports@example.com') AS recipients
FROM {{posts}}
GROUP BY account_id
