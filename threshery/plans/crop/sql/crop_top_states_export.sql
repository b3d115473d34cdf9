SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, name NULLS LAST)::INTEGER AS position,
    name AS state, count, avg_yield, total_production, total_area
FROM name_summaries
WHERE dimension = 'state' AND count >= 50
QUALIFY position <= 10
