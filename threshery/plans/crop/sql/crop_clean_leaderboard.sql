SELECT
    row_number() OVER (ORDER BY avg_yield DESC NULLS LAST, crop NULLS FIRST)::INTEGER AS position,
    'Top Crops by Yield' AS analysis_type, *
FROM (
    SELECT name AS crop, count AS records,
        ((score // 5000000000000000000000 + 1) // 2 / 100)::DECIMAL(15, 2) AS avg_yield,
        min_yield::DECIMAL(15, 6)::DECIMAL(15, 2) AS min_yield,
        max_yield::DECIMAL(15, 6)::DECIMAL(15, 2) AS max_yield
    FROM name_summaries
    WHERE dimension = 'crop' AND count >= 10
)
QUALIFY position <= 15
