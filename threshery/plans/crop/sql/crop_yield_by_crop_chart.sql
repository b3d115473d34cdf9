WITH bars AS (
    SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, name NULLS LAST) AS position
    FROM name_summaries
    WHERE dimension = 'crop' AND count >= 50
    QUALIFY position <= 15
)
SELECT position::INTEGER AS position, name AS crop, avg_yield, count,
    row_number() OVER (ORDER BY score NULLS LAST, name NULLS LAST)::INTEGER AS axis_position
FROM bars
