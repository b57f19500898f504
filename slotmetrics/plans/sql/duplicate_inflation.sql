SELECT
    day, publisher, count(*) AS fact_count, count(*) FILTER (is_current) AS current_count,
    coalesce(sum(n_revenue), 0) AS reported_revenue, coalesce(sum(n_revenue) FILTER (is_current), 0) AS current_revenue,
    reported_revenue - current_revenue AS excess_revenue
FROM (SELECT *, id = max(id) OVER (PARTITION BY ds, pid) AS is_current FROM {{facts}} WHERE day IS NOT NULL)
GROUP BY day, publisher
