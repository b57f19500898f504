WITH placed AS (
    SELECT
        *, regexp_full_match(pid, 'mm(_[0-9]+){3}') AS regular,
        if(regular, split_part(pid, '_', 2), 'invalid') AS member_no,
        if(regular, split_part(pid, '_', 3), 'invalid') AS site_no
    FROM {{current_facts}}
)
SELECT
    member_no, site_no, count(DISTINCT pid) AS slot_count, count(DISTINCT publisher)::INT AS publisher_count,
    first(publisher ORDER BY weight DESC, publisher) AS main_publisher, {{totals}}
FROM (SELECT *, count(*) OVER (PARTITION BY member_no, site_no, publisher) AS weight FROM placed)
GROUP BY member_no, site_no
