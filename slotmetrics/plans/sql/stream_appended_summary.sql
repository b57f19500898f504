SELECT day, publisher, count(*) AS fact_count, {{report_totals}}
FROM {{facts}}
WHERE day IS NOT NULL
GROUP BY day, publisher
