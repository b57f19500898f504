-- The five figures of a subtotal. The mean rate is rounded half-even in integer arithmetic.
try_cast(trunc(coalesce(sum(n_requests), 0)) AS BIGINT) AS requests,
coalesce([
    ((x.total // x.unit + (2 * (x.total % x.unit) + (x.total // x.unit) % 2 > x.unit)::INT)::BIGINT * 0.01) || '%'
    FOR x IN [{total: (sum(n_rate) * 1000000)::HUGEINT, unit: greatest(count(n_rate), 1) * 10000}]
][1], 'nan%') AS rate,
try_cast(trunc(coalesce(sum(n_impressions), 0)) AS BIGINT) AS impressions,
try_cast(trunc(coalesce(sum(n_clicks), 0)) AS BIGINT) AS clicks,
coalesce(sum(n_revenue), 0) AS revenue
