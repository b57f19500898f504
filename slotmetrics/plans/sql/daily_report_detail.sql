WITH reported AS (SELECT * FROM {{facts}} WHERE day >= DATE '2025-03-01')
SELECT * FROM {{report_rows}}
