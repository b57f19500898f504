WITH loaded AS {{items}}
SELECT
    CASE WHEN day IS NULL THEN 'quarantine' WHEN day < DATE '2025-03-15' THEN 'archive' ELSE 'live' END AS destination,
    * EXCLUDE (day)
FROM (SELECT *, {{day}} AS day FROM {{merged_facts}})
