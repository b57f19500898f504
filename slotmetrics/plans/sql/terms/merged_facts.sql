-- The fact table after an upsert of the items in a relation named loaded.
(
    SELECT * REPLACE (min(id) OVER same_key AS id, arg_min(create_time, id) OVER same_key AS create_time)
    FROM {{writes}} AS writes
    WINDOW same_key AS (PARTITION BY ds, pid)
    QUALIFY writes.id = max(writes.id) OVER same_key
)
