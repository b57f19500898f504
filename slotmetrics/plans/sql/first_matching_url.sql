SELECT * FROM tab_urls
WHERE regexp_matches(url, 'exchange\.example|market\.example|shop\.test')
QUALIFY tab_pos = min(tab_pos) OVER (PARTITION BY snapshot_id)
