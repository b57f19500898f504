SELECT
    date_trunc('hour', started) AS hour_start, status, count(*) AS response_count,
    sum(len(items))::BIGINT AS item_count,
    count(*) FILTER (landed_at > started + INTERVAL 15 MINUTES) AS late_count
FROM {{answers}}
GROUP BY hour_start, status
