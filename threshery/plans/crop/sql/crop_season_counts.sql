SELECT row_number() OVER (ORDER BY season NULLS FIRST)::INTEGER AS position,
    'Season Standardization' AS analysis_type, season, count(*) AS frequency
FROM cleaned
GROUP BY season
