SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, name NULLS LAST)::INTEGER AS position,
    name AS season, count, avg_yield, median_yield, sd_yield, min_yield, max_yield
FROM name_summaries
WHERE dimension = 'season'
