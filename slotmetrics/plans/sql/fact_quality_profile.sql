SELECT
    ds, metric, day IS NOT NULL AS has_day, count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (text = '') AS empty_count, count(value) AS readable_count,
    count(*) - null_count - empty_count - readable_count AS junk_count, count(*) FILTER (value = 0) AS zero_count,
    min(value) AS lowest, max(value) AS highest
FROM (
    SELECT
        ds, day, unnest(['requests', 'rate', 'impressions', 'clicks', 'revenue']) AS metric,
        unnest([requests, rate, impressions, clicks, revenue]) AS text,
        unnest([n_requests, n_rate, n_impressions, n_clicks, n_revenue]) AS value
    FROM {{facts}}
)
GROUP BY ds, day, metric
