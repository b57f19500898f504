WITH marked AS (
    SELECT *, day - lag(day) OVER (PARTITION BY pid ORDER BY day) > 1 AS after_gap FROM {{current_facts}}
)
SELECT
    pid, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
    (min(day) - lag(max(day)) OVER (PARTITION BY pid ORDER BY span) - 1)::INT AS gap_days,
    coalesce(sum(n_revenue), 0) AS revenue
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY pid ORDER BY day) AS span FROM marked)
GROUP BY pid, span
