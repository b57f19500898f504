-- Every item with a missing date or slot taken from its request, and whether it is then usable.
(
    SELECT *, {{day}} IS NOT NULL AND ({{too_long}}) IS NOT true AS usable
    FROM (
        SELECT * REPLACE (coalesce(ds, strftime(request_day, '%Y%m%d')) AS ds, coalesce(pid, requested_pid) AS pid)
        FROM {{items}}
    )
)
