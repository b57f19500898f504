WITH first_versions AS (
    SELECT ds, pid, id AS first_id, n_revenue AS first_number FROM {{facts}}
    WHERE create_time <= epoch(day + 1 + TIME '12:30:00')
    QUALIFY id = max(id) OVER (PARTITION BY ds, pid)
)
SELECT
    day, publisher, count(*) AS slot_count, count(*) - count(first_id) AS late_slots,
    count(first_id) FILTER (first_number IS DISTINCT FROM n_revenue) AS restated_slots,
    coalesce(sum(first_number), 0) AS first_revenue, coalesce(sum(n_revenue), 0) AS final_revenue
FROM {{current_facts}} LEFT JOIN first_versions USING (ds, pid)
GROUP BY day, publisher
