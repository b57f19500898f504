SELECT account_id, day, publisher, count(*) AS slot_count, {{report_totals}}
FROM {{current_facts}} JOIN (SELECT DISTINCT account_id, pid FROM slots) USING (pid)
WHERE day >= DATE '2025-03-01'
GROUP BY account_id, day, publisher
