SELECT row_number() OVER (ORDER BY file_name, line_id) AS id,
    * EXCLUDE (line_id, file_name, line, fault)
FROM checked_records
WHERE fault IS NULL
