SELECT * FROM {{refreshed_summary}}
