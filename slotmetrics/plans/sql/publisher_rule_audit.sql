WITH matches AS (
    SELECT rule_pos, id, pid, n_revenue, publisher, min(rule_pos) OVER (PARTITION BY id) AS winner_pos
    FROM {{current_facts}} JOIN publisher_rules ON contains(slot_name, keyword)
), rivals AS (
    SELECT rule_pos, publisher AS main_rival FROM matches
    WHERE winner_pos < rule_pos
    GROUP BY rule_pos, winner_pos, publisher
    QUALIFY row_number() OVER (PARTITION BY rule_pos ORDER BY count(*) DESC, winner_pos) = 1
)
SELECT
    rule_pos, keyword, count(id) AS matched_facts, count(id) FILTER (winner_pos = rule_pos) AS won_facts,
    count(DISTINCT pid) FILTER (winner_pos = rule_pos) AS won_slots,
    coalesce(sum(n_revenue) FILTER (winner_pos = rule_pos), 0) AS won_revenue,
    coalesce(sum(n_revenue) FILTER (winner_pos < rule_pos), 0) AS lost_revenue, main_rival
FROM publisher_rules LEFT JOIN matches USING (rule_pos) LEFT JOIN rivals USING (rule_pos)
GROUP BY rule_pos, keyword, main_rival
