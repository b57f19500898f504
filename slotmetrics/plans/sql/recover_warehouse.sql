WITH loaded AS {{items}}, restored AS (
    SELECT * FROM {{backup}}
), recovered AS (
    SELECT * FROM restored UNION ALL SELECT * FROM slot_facts ANTI JOIN restored USING (id)
)
SELECT *, {{day}} AS day FROM (WITH slot_facts AS (SELECT * FROM recovered) SELECT * FROM {{merged_facts}})
