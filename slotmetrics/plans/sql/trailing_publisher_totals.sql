SELECT report_date, publisher, count(DISTINCT day)::INT AS active_days, count(DISTINCT pid) AS slot_count, {{totals}}
FROM (SELECT *, day + unnest(range(31))::INT AS report_date FROM {{current_facts}})
WHERE report_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
GROUP BY report_date, publisher
