WITH slot_days AS {{current_facts}}
SELECT
    today.pid, today.day, today.n_revenue AS revenue, coalesce(sum(past.n_revenue) FILTER (age < 7), 0) AS week_revenue,
    (count(past.n_revenue) FILTER (age < 7))::INT AS week_days,
    week_revenue::DOUBLE / nullif(week_days, 0) AS week_mean,
    (today.n_revenue - max(past.n_revenue) FILTER (age = 7))::DECIMAL(38, 6) AS weekly_change
FROM (SELECT *, unnest(range(8))::INT AS age FROM slot_days) AS today
JOIN slot_days AS past ON past.pid = today.pid AND past.day = today.day - age
GROUP BY today.pid, today.day, today.n_revenue
