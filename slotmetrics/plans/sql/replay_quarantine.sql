SELECT
    run_id, slot_pos, item_pos, verdict, ds, pid, rate,
    CASE WHEN NOT usable THEN 'rejected' WHEN row_number() OVER newest_first = 1 THEN 'stored' ELSE 'superseded' END
        AS outcome,
    if(usable, first_value(revenue) OVER newest_first, NULL) AS table_revenue
FROM {{repaired_items}}
WINDOW newest_first AS (PARTITION BY ds, pid, usable ORDER BY run_id DESC, slot_pos DESC, item_pos DESC)
QUALIFY verdict <> 'accepted'
