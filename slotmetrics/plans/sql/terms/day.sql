-- The day of ds, if it is eight digits that form a date.
CASE WHEN regexp_full_match(ds, '[0-9]{8}') AND ds >= '0001' THEN try_strptime(ds, '%Y%m%d')::DATE END
