-- The totals of a group of typed facts. Counts are cut after summing.
try_cast(trunc(coalesce(sum(n_requests), 0)) AS BIGINT) AS requests,
try_cast(trunc(coalesce(sum(n_impressions), 0)) AS BIGINT) AS impressions,
try_cast(trunc(coalesce(sum(n_clicks), 0)) AS BIGINT) AS clicks,
coalesce(sum(n_revenue), 0) AS revenue
