WITH runs AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY slot_pos) = 1)
SELECT
    run_id, runs.account_id, (started::DATE - request_day)::INT AS used_days_back,
    coalesce(days_back, 1) AS set_days_back, post_id, used_days_back = set_days_back AS agrees
FROM runs
LEFT JOIN {{posts}} AS posts ON posts.account_id = runs.account_id AND posted_at <= started AND days_back IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY turn DESC) = 1
