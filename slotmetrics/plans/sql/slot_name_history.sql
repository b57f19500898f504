WITH stretches AS (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY day)
        - row_number() OVER (PARTITION BY pid, slot_name ORDER BY day) AS stretch
    FROM {{current_facts}}
)
SELECT
    pid, (row_number() OVER in_time)::INT AS version_no, slot_name, publisher, min(day) AS valid_from,
    lead(min(day)) OVER in_time AS valid_to, count(*) AS fact_count
FROM stretches
GROUP BY pid, slot_name, publisher, stretch
WINDOW in_time AS (PARTITION BY pid ORDER BY min(day))
