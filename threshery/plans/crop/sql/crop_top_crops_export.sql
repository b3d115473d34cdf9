SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, name NULLS LAST)::INTEGER AS position,
    name AS crop, count, avg_yield, total_production, total_area, avg_rainfall
FROM name_summaries
WHERE dimension = 'crop' AND count >= 50
QUALIFY position <= 10
