WITH runs AS (
    SELECT
        account_id, run_id, min(started) AS started, bool_and(status = 'not_logged_in') AS locked_out,
        count(*) AS answers, list(request_day) AS days
    FROM {{answers}}
    WHERE well_formed
    GROUP BY account_id, run_id
), stretches AS (
    SELECT *, count(*) FILTER (NOT locked_out) OVER in_turn AS stretch, lead(started) OVER in_turn AS next_started
    FROM runs
    WINDOW in_turn AS (PARTITION BY account_id ORDER BY run_id)
)
SELECT
    account_id, min(run_id) AS first_run_id, arg_min(started, run_id) AS began,
    last(next_started ORDER BY run_id) AS recovered, count(*) AS run_count, sum(answers)::BIGINT AS refused_responses,
    list_unique(flatten(list(days)))::INT AS days_missed
FROM stretches
WHERE locked_out
GROUP BY account_id, stretch
