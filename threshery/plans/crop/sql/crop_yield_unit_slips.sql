SELECT id, crop, state, yield, data_quality_flag,
    production / area::DOUBLE AS production_per_area,
    round(log10(yield / production_per_area))::INTEGER AS power_of_ten,
    yield / pow(10, power_of_ten) AS suggested_yield
FROM (FROM cleaned WHERE area > 0 AND production > 0 AND yield > 0 OFFSET 0)
WHERE power_of_ten <> 0 AND abs(log10(suggested_yield / production_per_area)) <= 0.15
