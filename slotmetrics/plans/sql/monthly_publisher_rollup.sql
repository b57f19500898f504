SELECT grain, report_month, shown AS publisher, count(DISTINCT pid) AS slot_count, count(*) AS fact_count, {{totals}}
FROM (
    SELECT
        *, if(grain IN ('both', 'month'), strftime(day, '%Y-%m'), 'ALL') AS report_month,
        if(grain IN ('both', 'publisher'), publisher, 'ALL') AS shown
    FROM (SELECT *, unnest(['both', 'month', 'publisher', 'all']) AS grain FROM {{current_facts}})
)
GROUP BY grain, report_month, shown
