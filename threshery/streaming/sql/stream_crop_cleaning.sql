SELECT *
FROM reports
