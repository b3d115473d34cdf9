SELECT 'Year Coverage' AS analysis_type, crop_year, count(*) AS records,
    count(DISTINCT state) AS states_covered, count(DISTINCT crop) AS crops_covered
FROM cleaned
GROUP BY ALL
