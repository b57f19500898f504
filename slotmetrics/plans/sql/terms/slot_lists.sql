-- Each account's last posted slot list, or else its default one.
(
    WITH last_posts AS (
        SELECT account_id, post_id, string_split(slot_text, chr(10)) AS entries FROM {{posts}}
        WHERE slot_text IS NOT NULL
        QUALIFY turn = max(turn) OVER (PARTITION BY account_id)
    )
    SELECT account_id, (generate_subscripts(entries, 1) - 1)::INT AS slot_pos, unnest(entries) AS pid, post_id
    FROM last_posts
    UNION ALL
    SELECT *, NULL FROM slots WHERE account_id NOT IN (SELECT account_id FROM last_posts)
)
