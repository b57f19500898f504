-- The summary output on 2025-04-14, after all responses are loaded.
(
    WITH loaded AS {{items}},
    reported AS (SELECT *, {{typed_columns}} FROM {{merged_facts}} WHERE day >= DATE '2025-03-15')
    SELECT * FROM {{summary_rows}}
)
