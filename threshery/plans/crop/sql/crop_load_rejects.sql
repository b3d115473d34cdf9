SELECT line_id, file_name, line, fault[1] AS reason, fault[2] AS bad_column
FROM checked_records
WHERE fault IS NOT NULL
