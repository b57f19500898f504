SELECT
    account_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT (day, publisher)) AS row_count,
    coalesce(sum(n_revenue), 0) AS revenue,
    coalesce(array_to_string(any_value(addresses), ', '), 'reports@example.com') AS recipients
FROM {{current_facts}}
JOIN (SELECT DISTINCT account_id, pid FROM {{slot_lists}}) USING (pid)
LEFT JOIN (SELECT account_id, arg_max(addresses, turn) AS addresses FROM {{posts}} GROUP BY ALL) USING (account_id)
WHERE day >= DATE '2025-03-01'
GROUP BY account_id
