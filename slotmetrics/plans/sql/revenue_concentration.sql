SELECT
    pid, row_number() OVER ranking AS place, revenue, sum(revenue) OVER ranking AS running_revenue,
    running_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS running_share
FROM (
    SELECT pid, coalesce(sum(n_revenue), 0) AS revenue FROM {{current_facts}}
    WHERE day >= DATE '2025-03-01'
    GROUP BY pid
)
WINDOW ranking AS (ORDER BY revenue DESC, pid)
