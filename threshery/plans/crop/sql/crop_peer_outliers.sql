SELECT id, crop, state, yield, low::DOUBLE AS lower_bound, high::DOUBLE AS upper_bound
FROM (
    SELECT *,
        quantile_cont(fine_yield, 0.25) OVER (PARTITION BY crop, state) AS q1,
        quantile_cont(fine_yield, 0.75) OVER (PARTITION BY crop, state) AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM measured
)
WHERE yield NOT BETWEEN low AND high
