WITH RECURSIVE names AS (SELECT DISTINCT pid, slot_name FROM slot_facts WHERE slot_name <> ''),
links AS (SELECT DISTINCT one.pid, other.pid AS linked FROM names AS one JOIN names AS other USING (slot_name)),
reachable (pid, reached) AS (
    SELECT DISTINCT pid, pid FROM slot_facts
    UNION
    SELECT reachable.pid, linked FROM reachable JOIN links ON links.pid = reached
)
SELECT pid, min(reached) AS lineage_pid, count(*) AS lineage_size FROM reachable GROUP BY pid
