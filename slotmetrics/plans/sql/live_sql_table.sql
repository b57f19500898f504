WITH accepted AS MATERIALIZED (
    SELECT * FROM {{repaired_items}}
), appended AS (
    WITH loaded AS (SELECT * FROM accepted) SELECT * FROM {{writes}}
), upserted AS (
    WITH loaded AS (SELECT * FROM accepted) SELECT * FROM {{merged_facts}}
), replayed AS (
    WITH loaded AS (SELECT * REPLACE ('accepted' AS verdict) FROM accepted WHERE usable) SELECT * FROM {{merged_facts}}
), stages AS (
    SELECT 'start' AS stage, * FROM slot_facts
    UNION ALL SELECT 'append', * FROM appended
    UNION ALL SELECT 'upsert', * FROM upserted
    UNION ALL SELECT 'replay', * FROM replayed
    UNION ALL SELECT 'archive', * FROM replayed WHERE {{day}} >= DATE '2025-03-15'
)
SELECT stage, ds, count(*) AS fact_count, count(DISTINCT pid) AS slot_count, {{totals}}
FROM (SELECT stage, ds, pid, {{typed_columns}} FROM stages)
GROUP BY stage, ds
