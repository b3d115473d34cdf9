SELECT
    row_number() OVER (
        ORDER BY crop_year DESC NULLS LAST, state NULLS FIRST, crop NULLS FIRST, id
    )::INTEGER AS position,
    'Zero Yield Analysis' AS analysis_type, crop, state, season, crop_year, area, production,
    annual_rainfall, fertilizer, pesticide
FROM crop_yield_raw
WHERE yield = 0
QUALIFY position <= 20
