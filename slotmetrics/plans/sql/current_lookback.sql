SELECT account_id, days_back, (DATE '2025-04-14' - days_back)::VARCHAR AS request_ds, refused_posts
FROM (
    SELECT
        account_id, coalesce(arg_max(days_back, turn), 1) AS days_back,
        count(*) FILTER (route = 'update_query_days' AND days_back IS NULL) AS refused_posts
    FROM {{posts}}
    GROUP BY account_id
)
