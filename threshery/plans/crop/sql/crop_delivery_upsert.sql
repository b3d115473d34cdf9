WITH versions AS (
    SELECT * REPLACE (
        trim(crop, ' ') AS crop, trim(season, ' ') AS season, trim(state, ' ') AS state
    )
    FROM (
        SELECT *, 'raw' AS origin, id AS origin_id FROM crop_yield_raw
        UNION ALL BY NAME
        SELECT *, 'delivery' AS origin, report_id AS origin_id FROM crop_deliveries
    )
)
SELECT crop, crop_year, season, state, area, production, annual_rainfall, fertilizer, pesticide,
    yield, data_quality_flag, origin, origin_id
FROM versions
JOIN flags ON flag_ordinal = if(yield < 0, 2, if(yield = 0, 3, if(yield > 1000, 4, 1)))
QUALIFY row_number() OVER (
    PARTITION BY crop, crop_year, season, state
    ORDER BY origin = 'raw', reported_at DESC NULLS LAST, origin_id DESC
) = 1
