SELECT
    id,
    'INSERT INTO `slot_facts` (`id`, `ds`, `pid`, `slot_name`, `requests`, `rate`, `impressions`, `clicks`, '
    || '`revenue`, `create_time`) VALUES (' || id || ', ' || array_to_string([
        coalesce('''' || replace(replace(replace(
            regexp_replace(value, $$[\\'"]$$, '\\\0', 'g'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'
        ) || '''', 'NULL')
        FOR value IN [ds, pid, slot_name, requests, rate, impressions, clicks, revenue]
    ], ', ') || ', ' || create_time || ');' AS line_text
FROM slot_facts
