-- Every item of every response, with its verdict.
(
    WITH fields AS (
        SELECT
            run_id, slot_pos, (place - 1)::INT AS item_pos, landed_at, request_day, pid AS requested_pid,
            item ->> 'ds' AS ds, item ->> 'pid' AS pid, item ->> 'adzoneName' AS slot_name,
            item ->> 'qingqiupv' AS requests, item ->> 'effectPv' AS impressions,
            item ->> 'effectClk' AS clicks, item ->> 'estIncome' AS revenue,
            regexp_extract(
                coalesce(nullif(item ->> 'activeRatioDf', ''), '0'),
                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
            ) AS ratio
        FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM {{answers}})
    ), rated AS (
        SELECT *, CASE
            WHEN try_cast(ratio AS DECIMAL(28, 6)) IS NOT NULL THEN printf('%.2f%%', try_cast(ratio AS DOUBLE) * 100)
        END AS rate
        FROM fields
    )
    SELECT * EXCLUDE (ratio), CASE
        WHEN item_pos > min(item_pos) FILTER (rate IS NULL) OVER (PARTITION BY run_id, slot_pos) THEN 'after_bad_ratio'
        WHEN rate IS NULL THEN 'bad_ratio'
        WHEN ds IS NULL OR pid IS NULL THEN 'missing_key'
        WHEN {{too_long}} THEN 'too_long'
        WHEN {{day}} IS NULL THEN 'bad_day'
        ELSE 'accepted'
    END AS verdict
    FROM rated
)
