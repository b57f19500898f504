-- The summary output over a relation named reported.
(
    SELECT row_number() OVER (ORDER BY day_order, group_order) - 1 AS pos, * EXCLUDE (day_order, group_order)
    FROM {{subtotal_rows}}
)
