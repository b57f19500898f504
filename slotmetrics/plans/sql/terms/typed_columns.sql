-- A fact's day and publisher, and its metrics as numbers named n_<metric>.
{{day}} AS day,
CASE WHEN slot_name IS NULL THEN 'unknown' ELSE coalesce(
    (SELECT arg_min(keyword, rule_pos) FROM publisher_rules WHERE contains(slot_name, keyword)), 'other'
) END AS publisher,
try_cast(regexp_extract(
    COLUMNS('^(requests|impressions|clicks|revenue)$'), '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
) AS DECIMAL(28, 6)) AS 'n_\1',
CASE WHEN contains(rate, '%') THEN
    try_cast(regexp_extract(replace(rate, '%', ''), '^([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DECIMAL(18, 6))
END AS n_rate
