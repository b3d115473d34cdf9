SELECT
    row_number() OVER (ORDER BY avg_yield DESC NULLS LAST, state NULLS FIRST)::INTEGER AS position,
    'State Productivity' AS analysis_type, *
FROM (
    SELECT state, count(*) AS records,
        avg(yield)::DECIMAL(18, 11)::DECIMAL(15, 2) AS avg_yield,
        sum(production)::DECIMAL(38, 0) AS total_production
    FROM clean
    GROUP BY state
)
QUALIFY position <= 15
