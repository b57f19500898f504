SELECT post_id, account_id, posted_at, route, form_text, CASE
    WHEN route NOT IN ('update_ad_slots', 'update_email_recipients', 'update_query_days') THEN 'unknown_route'
    WHEN form_text IS NULL THEN 'missing_field'
    WHEN route = 'update_query_days' THEN 'invalid_look_back'
    ELSE 'no_valid_address'
END AS reason
FROM {{posts}}
WHERE slot_text IS NULL AND days_back IS NULL AND addresses IS NULL
