WITH arrivals AS (
    SELECT * EXCLUDE (created_at) FROM crop_yield_raw
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (reported_at) FROM crop_deliveries
)
SELECT row_number() OVER (ORDER BY report_id NULLS FIRST, id) AS id, report_id,
    trim(crop, ' ') AS crop, crop_year, trim(season, ' ') AS season, trim(state, ' ') AS state,
    area, production, annual_rainfall, fertilizer, pesticide, yield, data_quality_flag
FROM arrivals
JOIN flags ON flag_ordinal = if(yield < 0, 2, if(yield = 0, 3, if(yield > 1000, 4, 1)))
