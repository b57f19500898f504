WITH loaded AS {{items}}
SELECT * EXCLUDE (id, create_time) FROM {{merged_facts}}
