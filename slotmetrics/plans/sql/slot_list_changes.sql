WITH lists AS (
    SELECT
        post_id, account_id, posted_at, string_split(slot_text, chr(10)) AS entries,
        coalesce(lag(entries) OVER (PARTITION BY account_id ORDER BY turn), default_entries, []) AS earlier
    FROM {{posts}}
    LEFT JOIN (SELECT account_id, list(pid) AS default_entries FROM slots GROUP BY ALL) USING (account_id)
    WHERE slot_text IS NOT NULL
)
SELECT post_id, pid, account_id, posted_at, if(list_contains(entries, pid), 'added', 'removed') AS change_kind
FROM (SELECT *, unnest(list_distinct(entries || earlier)) AS pid FROM lists)
WHERE pid <> '' AND list_contains(entries, pid) <> list_contains(earlier, pid)
