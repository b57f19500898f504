SELECT
    date_trunc('week', day)::DATE AS week_start, publisher,
    sum(n_impressions) FILTER (n_requests IS NOT NULL)::DOUBLE
        / nullif(sum(n_requests) FILTER (n_impressions IS NOT NULL), 0) AS fill_ratio,
    sum(n_clicks) FILTER (n_impressions IS NOT NULL)::DOUBLE
        / nullif(sum(n_impressions) FILTER (n_clicks IS NOT NULL), 0) AS click_ratio,
    1000 * sum(n_revenue) FILTER (n_impressions IS NOT NULL)::DOUBLE
        / nullif(sum(n_impressions) FILTER (n_revenue IS NOT NULL), 0) AS revenue_per_mille,
    avg(n_rate)::DOUBLE AS plain_rate,
    sum(n_rate::DOUBLE * n_clicks) FILTER (n_clicks > 0)
        / sum(n_clicks) FILTER (n_clicks > 0 AND n_rate IS NOT NULL) AS weighted_rate
FROM {{current_facts}}
GROUP BY week_start, publisher
