WITH incoming AS (
    SELECT *, {{typed_columns}}, count(*) OVER (PARTITION BY ds, pid) AS item_count
    FROM {{items}}
    WHERE verdict = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY ds, pid ORDER BY run_id DESC, slot_pos DESC, item_pos DESC) = 1
), compared AS (
    SELECT ds, pid, old.id, item_count, old.n_revenue AS old_revenue, incoming.n_revenue AS new_revenue, concat_ws(
        ',',
        if(old.slot_name IS DISTINCT FROM incoming.slot_name, 'slot_name', NULL),
        if(old.requests IS DISTINCT FROM incoming.requests, 'requests', NULL),
        if(old.rate IS DISTINCT FROM incoming.rate, 'rate', NULL),
        if(old.impressions IS DISTINCT FROM incoming.impressions, 'impressions', NULL),
        if(old.clicks IS DISTINCT FROM incoming.clicks, 'clicks', NULL),
        if(old.revenue IS DISTINCT FROM incoming.revenue, 'revenue', NULL)
    ) AS differing
    FROM incoming LEFT JOIN {{current_facts}} AS old USING (ds, pid)
)
SELECT
    ds, pid, CASE WHEN id IS NULL THEN 'insert' WHEN differing = '' THEN 'same' ELSE 'update' END AS change_kind,
    if(id IS NULL, '', differing) AS changed_columns, item_count, old_revenue, new_revenue
FROM compared
