SELECT 'Duplicate Check' AS analysis_type, crop, crop_year, season, state,
    count(*) AS duplicate_count
FROM cleaned
GROUP BY ALL
HAVING duplicate_count >= 2
