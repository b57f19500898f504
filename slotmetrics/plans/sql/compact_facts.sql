SELECT
    * REPLACE (min(id) OVER same_key AS id, arg_min(create_time, id) OVER same_key AS create_time),
    count(*) OVER same_key AS write_count
FROM slot_facts
WINDOW same_key AS (PARTITION BY ds, pid)
QUALIFY slot_facts.id = max(slot_facts.id) OVER same_key
