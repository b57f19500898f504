WITH accepted AS (
    SELECT * FROM {{items}} WHERE verdict = 'accepted'
), offers AS (
    (
        SELECT
            'cycle' AS source, due.account_id, TIMESTAMP '2025-04-14 12:15:00' AS started,
            accepted.* REPLACE (NULL::BIGINT AS run_id, due.slot_pos AS slot_pos)
        FROM {{due_slots}} AS due
        JOIN {{recorded_answers}} AS answers USING (account_id, pid, request_day)
        JOIN accepted ON accepted.run_id = answers.run_id AND accepted.slot_pos = answers.slot_pos
        QUALIFY row_number() OVER (
            PARTITION BY ds, accepted.pid ORDER BY due.account_id DESC, due.slot_pos DESC, item_pos DESC
        ) = 1
    ) UNION ALL BY NAME (
        SELECT 'landed' AS source, *
        FROM accepted
        JOIN (SELECT DISTINCT run_id, slot_pos, account_id, started FROM responses) USING (run_id, slot_pos)
        QUALIFY row_number() OVER (PARTITION BY ds, pid ORDER BY run_id DESC, slot_pos DESC, item_pos DESC) = 1
    ) UNION ALL BY NAME (
        SELECT 'stored' AS source, * FROM slot_facts QUALIFY id = max(id) OVER (PARTITION BY ds, pid)
    )
)
SELECT
    ds, pid, source, account_id, run_id, started, slot_pos, item_pos,
    slot_name, requests, rate, impressions, clicks, revenue
FROM offers
QUALIFY row_number() OVER (PARTITION BY ds, pid ORDER BY started DESC NULLS LAST, source = 'landed') = 1
