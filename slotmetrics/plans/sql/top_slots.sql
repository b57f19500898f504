SELECT
    day, publisher, (row_number() OVER (PARTITION BY day, publisher ORDER BY n_revenue DESC, pid))::INT AS place,
    pid, slot_name, n_revenue AS revenue,
    n_revenue::DOUBLE / nullif(sum(n_revenue) OVER (PARTITION BY day, publisher), 0) AS revenue_share
FROM {{current_facts}}
WHERE n_revenue IS NOT NULL
QUALIFY place <= 10
