WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, publisher, pid, coalesce(sum(n_revenue), 0) AS earned
    FROM {{current_facts}}
    GROUP BY ALL
), earlier AS (SELECT week_start + 7 AS week_start, publisher, pid, earned AS earned_before FROM weekly)
SELECT
    week_start, publisher, coalesce(sum(earned), 0) AS revenue, coalesce(sum(earned_before), 0) AS previous_revenue,
    coalesce(sum(earned) FILTER (earned_before IS NULL), 0) AS gained_revenue,
    coalesce(sum(earned_before) FILTER (earned IS NULL), 0) AS lost_revenue,
    coalesce(sum(earned - earned_before), 0) AS kept_change,
    count(*) - count(earned_before) AS gained_slots, count(*) - count(earned) AS lost_slots
FROM weekly FULL JOIN earlier USING (week_start, publisher, pid)
WHERE week_start BETWEEN DATE '2025-01-06' AND DATE '2025-03-24'
GROUP BY week_start, publisher
