WITH filled AS (SELECT DISTINCT pid, {{day}} AS request_day FROM slot_facts),
wanted AS (
    SELECT *, DATE '2025-03-31' - days_back AS request_day
    FROM (SELECT DISTINCT account_id, pid, unnest(range(1, 31))::INT AS days_back FROM slots WHERE pid <> '')
)
SELECT
    account_id, pid, request_day, days_back,
    EXISTS (SELECT 1 FROM filled WHERE pid = wanted.pid AND request_day < wanted.request_day)
    AND EXISTS (SELECT 1 FROM filled WHERE pid = wanted.pid AND request_day > wanted.request_day) AS is_gap
FROM wanted ANTI JOIN filled USING (pid, request_day)
