SELECT id, season, yield, if(yield < q1, 'low', 'high') AS side
FROM (
    SELECT *,
        quantile_cont(fine_yield, 0.25) OVER (PARTITION BY season) AS q1,
        quantile_cont(fine_yield, 0.75) OVER (PARTITION BY season) AS q3
    FROM measured
)
WHERE yield NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
