-- The subtotal rows over a relation named reported, with the first ids that order them.
(
    SELECT
        min(group_order) OVER (PARTITION BY day) AS day_order, group_order,
        strftime(day, '%Y/%m/%d') AS ds, 'TOTAL' AS pid, publisher AS slot_name,
        requests::VARCHAR AS requests, rate, impressions::VARCHAR AS impressions, clicks::VARCHAR AS clicks,
        round_even(revenue, 2)::VARCHAR AS revenue
    FROM (SELECT day, publisher, min(id) AS group_order, {{report_totals}} FROM reported GROUP BY day, publisher)
)
