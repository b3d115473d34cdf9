SELECT * EXCLUDE (flag_ordinal) REPLACE (row_number() OVER (ORDER BY id) AS id)
FROM cleaned
