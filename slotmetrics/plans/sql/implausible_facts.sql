SELECT * FROM (
    SELECT id, unnest([
        if(day IS NULL, 'no_day', NULL),
        if(day - DATE '1970-01-01' > floor(create_time / 86400), 'future_day', NULL),
        if(n_requests < 0 OR n_impressions < 0 OR n_clicks < 0 OR n_revenue < 0, 'negative', NULL),
        if(n_impressions > n_requests, 'impressions_over_requests', NULL),
        if(n_clicks > n_impressions, 'clicks_over_impressions', NULL),
        if(n_rate > 100, 'rate_over_100', NULL)
    ]) AS finding, ds, pid
    FROM {{facts}}
)
WHERE finding IS NOT NULL
