-- Every post with its place in the order of posting and the setting that it makes, if it is valid.
(
    SELECT
        * EXCLUDE (valid_lines),
        row_number() OVER (ORDER BY posted_at, post_id) AS turn,
        CASE WHEN route = 'update_ad_slots' THEN replace(form_text, chr(13), '') END AS slot_text,
        CASE
            WHEN route = 'reset_query_days' THEN 1
            WHEN route = 'update_query_days'
                THEN try_cast(regexp_extract(form_text, '^0*([1-9]|[12][0-9]|30)$', 1) AS INT)
        END AS days_back,
        CASE
            WHEN route = 'reset_email_recipients' THEN ['reports@example.com']
            WHEN route = 'update_email_recipients' AND len(valid_lines) > 0
                THEN [line FOR line, place IN valid_lines IF list_position(valid_lines, line) = place]
        END AS addresses
    FROM (
        SELECT *, [
            regexp_replace(line, '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g')
            FOR line IN string_split(form_text, chr(10)) IF contains(line, '@') AND contains(line, '.')
        ] AS valid_lines
        FROM setting_posts
    )
)
