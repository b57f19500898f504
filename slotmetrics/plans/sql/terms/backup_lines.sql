-- Every backup line of the fact table, with its values and the reason, if any, for which it is rejected.
(
    WITH matched AS (
        SELECT *, regexp_extract(
            line_text,
            '(?s)^INSERT INTO `slot_facts` \(`id`, `ds`, `pid`, `slot_name`, `requests`, `rate`, `impressions`, '
            || '`clicks`, `revenue`, `create_time`\) VALUES \((NULL|-?[0-9]+), '
            || repeat($$(NULL|'(?:[^'\\]|\\.|'')*'), $$, 8) || '(NULL|-?[0-9]+)\);\r?$',
            ['id', 'ds', 'pid', 'slot_name', 'requests', 'rate', 'impressions', 'clicks', 'revenue', 'create_time']
        ) AS v
        FROM dump_lines
        WHERE starts_with(line_text, 'INSERT INTO `slot_facts`')
    ), unescaped AS (
        SELECT *, [
            CASE WHEN quoted <> 'NULL' THEN coalesce(array_to_string([
                CASE piece WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9)
                ELSE if(piece[1] IN ('\', ''''), piece[2:], piece) END
                FOR piece IN regexp_extract_all(quoted[2:-2], $$(?s)[^'\\]+|\\.|''$$)
            ], ''), '') END
            FOR quoted IN [v.ds, v.pid, v.slot_name, v.requests, v.rate, v.impressions, v.clicks, v.revenue]
        ] AS texts
        FROM matched
    ), judged AS (
        SELECT
            dump_id, line_no, line_text, try_cast(v.id AS BIGINT) AS id, texts[1] AS ds, texts[2] AS pid,
            texts[3] AS slot_name, texts[4] AS requests, texts[5] AS rate, texts[6] AS impressions,
            texts[7] AS clicks, texts[8] AS revenue, try_cast(v.create_time AS BIGINT) AS create_time,
            CASE
                WHEN v.id = '' THEN 'incomplete'
                WHEN 'NULL' IN (v.id, v.ds, v.pid, v.create_time) THEN 'missing_key'
                WHEN id IS NULL OR create_time IS NULL THEN 'out_of_range'
                WHEN {{too_long}} THEN 'too_long'
            END AS fault
        FROM unescaped
    )
    SELECT * EXCLUDE (fault), coalesce(
        fault, CASE WHEN row_number() OVER (PARTITION BY id, fault ORDER BY dump_id, line_no) > 1 THEN 'repeated_id' END
    ) AS reason
    FROM judged
)
