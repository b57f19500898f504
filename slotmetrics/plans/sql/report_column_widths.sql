WITH reported AS (SELECT * FROM {{facts}} WHERE day >= DATE '2025-03-01'),
sheets AS (
    SELECT 'detail' AS sheet, * EXCLUDE (pos, row_kind) FROM {{report_rows}}
    UNION ALL
    SELECT 'summary', * EXCLUDE (pos) FROM {{summary_rows}}
),
minimums (column_name, minimum) AS (
    VALUES ('ds', 12), ('pid', 25), ('slot_name', 30), ('requests', 15), ('rate', 25),
        ('impressions', 15), ('clicks', 15), ('revenue', 15)
),
cells AS (
    SELECT * FROM sheets
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (ds, pid, slot_name, requests, rate, impressions, clicks, revenue))
)
SELECT
    sheet, column_name, greatest(max(length(cell)), length(column_name))::INT AS longest,
    greatest(least(longest + 2, 50), minimum) AS width
FROM cells JOIN minimums USING (column_name)
GROUP BY sheet, column_name, minimum
