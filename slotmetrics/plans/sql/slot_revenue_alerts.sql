WITH judged AS (
    SELECT
        pid, day, n_revenue AS revenue,
        median(n_revenue::DECIMAL(30, 7)) OVER history AS middle, count(*) OVER history AS days
    FROM {{current_facts}}
    WHERE n_revenue IS NOT NULL
    WINDOW history AS (
        PARTITION BY pid ORDER BY day RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT
    pid, day, if(revenue > middle, 'spike', 'drop') AS alert, revenue,
    middle::DOUBLE AS baseline, days::INT AS history_days
FROM judged
WHERE days >= 7 AND middle > 0 AND (revenue * 2 < middle OR revenue > middle * 2)
