SELECT day, publisher, {{report_totals}}
FROM {{facts}}
WHERE day >= DATE '2025-03-01'
GROUP BY day, publisher
