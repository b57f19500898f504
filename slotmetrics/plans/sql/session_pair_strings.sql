SELECT
    session_id, string_agg(pair_name || '=' || pair_value, '; ' ORDER BY pair_pos) AS pair_text,
    count(*) AS pair_count
FROM session_pairs
WHERE pair_name IS NOT NULL AND pair_value IS NOT NULL
GROUP BY session_id
