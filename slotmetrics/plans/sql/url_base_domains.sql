SELECT
    snapshot_id, tab_pos,
    nullif(lower(regexp_replace(
        string_split(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '@')[-1], ':[0-9]*$', ''
    )), '') AS host,
    array_to_string(string_split(host, '.')[-2:], '.') AS base_domain
FROM tab_urls
