WITH ranked AS (
    SELECT variable,
        rank() OVER (PARTITION BY variable ORDER BY value)
            + count(*) OVER (PARTITION BY variable, value) / 2 AS value_rank,
        rank() OVER (PARTITION BY variable ORDER BY yield)
            + count(*) OVER (PARTITION BY variable, yield) / 2 AS yield_rank
    FROM (FROM numbers QUALIFY count(value) OVER (PARTITION BY id) = 7)
),
correlated AS (
    SELECT variable, variable_order,
        nullif(corr(value_rank, yield_rank), 'nan'::DOUBLE) AS rho, count(value_rank) AS n
    FROM variables
    LEFT JOIN ranked USING (variable)
    GROUP BY ALL
)
SELECT row_number() OVER (
        ORDER BY round(abs(rho), 12) DESC NULLS LAST, variable_order
    )::INTEGER AS position,
    variable, rho, n
FROM correlated
