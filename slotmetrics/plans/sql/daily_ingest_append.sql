WITH loaded AS {{items}}
SELECT * FROM {{writes}}
