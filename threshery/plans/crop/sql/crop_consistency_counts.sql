SELECT 'Area-Production Consistency' AS analysis_type, count(*) AS total_records,
    count(*) FILTER (area > 0 AND production = 0) AS zero_production_with_area,
    count(*) FILTER (area = 0 AND production > 0) AS production_without_area,
    count(*) FILTER (area > 0 AND production > 0 AND yield = 0) AS zero_yield_with_production
FROM crop_yield_raw
