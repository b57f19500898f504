SELECT
    CASE WHEN day IS NULL THEN 'quarantine' WHEN day < DATE '2025-03-01' THEN 'archive' ELSE 'live' END AS destination,
    ds, count(*) AS fact_count, min(id) AS lowest_id, max(id) AS highest_id, coalesce(sum(n_revenue), 0) AS revenue
FROM {{facts}}
GROUP BY destination, ds
