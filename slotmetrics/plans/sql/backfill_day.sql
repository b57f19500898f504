WITH loaded AS (SELECT * FROM {{items}} WHERE request_day = DATE '2025-03-30' AND verdict = 'accepted'),
earlier AS (
    SELECT day, publisher, count(*) AS old_slots, sum(n_revenue) AS old_revenue
    FROM {{current_facts}} WHERE ds IN (SELECT ds FROM loaded)
    GROUP BY day, publisher
),
later AS (
    SELECT day, publisher, count(*) AS slot_count, {{report_totals}}
    FROM (SELECT *, {{typed_columns}} FROM {{merged_facts}}) WHERE ds IN (SELECT ds FROM loaded)
    GROUP BY day, publisher
)
SELECT
    day, publisher, coalesce(old_slots, 0) AS old_slots, coalesce(old_revenue, 0) AS old_revenue,
    coalesce(later.slot_count, 0) AS slot_count, if(later.slot_count IS NULL, 0, requests) AS requests,
    coalesce(rate, 'nan%') AS rate, if(later.slot_count IS NULL, 0, impressions) AS impressions,
    if(later.slot_count IS NULL, 0, clicks) AS clicks, coalesce(revenue, 0) AS revenue
FROM earlier FULL JOIN later USING (day, publisher)
