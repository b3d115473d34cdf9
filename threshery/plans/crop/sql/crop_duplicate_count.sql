SELECT count(*) AS total_records,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM clean)) AS duplicate_count
FROM clean
