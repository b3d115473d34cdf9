SELECT row_number() OVER (ORDER BY season NULLS FIRST)::INTEGER AS position,
    'Season Name Issues' AS analysis_type, season, strlen(season)::INTEGER AS length,
    count(*) AS frequency
FROM crop_yield_raw
GROUP BY season
