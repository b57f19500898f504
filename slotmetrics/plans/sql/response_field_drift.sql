WITH listed AS (
    SELECT *, row_number() OVER () AS item_no, count(*) OVER (PARTITION BY run_date) AS all_items
    FROM (SELECT started::DATE AS run_date, unnest(items) AS item FROM {{answers}})
), fields AS (
    SELECT
        run_date, item_no, all_items, unnest(json_keys(item)) AS field_name, unnest(json_type(item, '$.*')) AS kind,
        generate_subscripts(json_keys(item), 1) AS place
    FROM listed
)
SELECT
    run_date, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS item_count, count(*) / any_value(all_items) AS item_share
FROM (SELECT * FROM fields QUALIFY place = max(place) OVER (PARTITION BY item_no, field_name))
GROUP BY ALL
