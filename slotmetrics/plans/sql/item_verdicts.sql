SELECT run_id, slot_pos, item_pos, ds, pid, slot_name, requests, rate, impressions, clicks, revenue, verdict
FROM {{items}}
