-- The detail output over a relation named reported.
(
    SELECT
        row_number() OVER (ORDER BY day_order, group_order NULLS LAST, id NULLS LAST) - 1 AS pos,
        row_kind, ds, pid, slot_name, requests, rate, impressions, clicks, revenue
    FROM (
        SELECT
            'detail' AS row_kind, id,
            min(id) OVER (PARTITION BY day) AS day_order, min(id) OVER (PARTITION BY day, publisher) AS group_order,
            strftime(day, '%Y/%m/%d') AS ds, pid, slot_name, requests, rate, impressions, clicks, revenue
        FROM reported
        UNION ALL
        SELECT 'subtotal', NULL, * FROM {{subtotal_rows}}
        UNION ALL
        SELECT 'separator', NULL, min(id), NULL, '', '', '', '', '', '', '', '' FROM reported GROUP BY day
    )
)
