SELECT
    row_number() OVER (
        ORDER BY round(abs(r), 12) DESC NULLS LAST, variable_order
    )::INTEGER AS position,
    variable, round(r, 3) AS r
FROM yield_correlations
