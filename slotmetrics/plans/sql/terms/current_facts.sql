-- The last write of each slot and readable day, typed.
(SELECT * FROM {{facts}} WHERE day IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY ds, pid))
