WITH saved AS {{backup}},
live AS (SELECT * FROM slot_facts WHERE id <= (SELECT max(id) FROM saved))
SELECT
    id,
    CASE WHEN live.id IS NULL THEN 'only_backup' WHEN saved.id IS NULL THEN 'only_live' ELSE 'changed' END AS finding,
    coalesce(live.ds, saved.ds) AS ds, coalesce(live.pid, saved.pid) AS pid,
    if(finding <> 'changed', '', concat_ws(
        ',',
        if(saved.ds IS DISTINCT FROM live.ds, 'ds', NULL),
        if(saved.pid IS DISTINCT FROM live.pid, 'pid', NULL),
        if(saved.slot_name IS DISTINCT FROM live.slot_name, 'slot_name', NULL),
        if(saved.requests IS DISTINCT FROM live.requests, 'requests', NULL),
        if(saved.rate IS DISTINCT FROM live.rate, 'rate', NULL),
        if(saved.impressions IS DISTINCT FROM live.impressions, 'impressions', NULL),
        if(saved.clicks IS DISTINCT FROM live.clicks, 'clicks', NULL),
        if(saved.revenue IS DISTINCT FROM live.revenue, 'revenue', NULL),
        if(saved.create_time IS DISTINCT FROM live.create_time, 'create_time', NULL)
    )) AS changed_columns
FROM saved FULL JOIN live USING (id)
WHERE finding <> 'changed' OR changed_columns <> ''
