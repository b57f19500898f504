SELECT account_id, array_to_string(addresses, ', ') AS recipients, len(addresses)::INT AS recipient_count, refused_posts
FROM (
    SELECT
        account_id, coalesce(arg_max(addresses, turn), ['reports@example.com']) AS addresses,
        count(*) FILTER (route = 'update_email_recipients' AND addresses IS NULL) AS refused_posts
    FROM {{posts}}
    GROUP BY account_id
)
