SELECT * EXCLUDE (id, create_time)
FROM (SELECT *, 'live' AS origin FROM slot_facts UNION ALL SELECT *, 'backup' FROM {{backup}})
QUALIFY row_number() OVER (PARTITION BY ds, pid ORDER BY origin = 'live' DESC, id DESC) = 1
