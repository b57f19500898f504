WITH loaded AS {{items}}
SELECT day, publisher, count(*) AS slot_count, {{report_totals}}
FROM (SELECT *, {{typed_columns}} FROM {{merged_facts}})
WHERE day IS NOT NULL
GROUP BY day, publisher
