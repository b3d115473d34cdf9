WITH judged AS (
    SELECT quantile_cont(yield::DECIMAL(18, 9), 0.25) OVER () AS q1,
        quantile_cont(yield::DECIMAL(18, 9), 0.75) OVER () AS q3,
        if(yield BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), NULL, yield) AS outlier
    FROM clean
)
SELECT count(*) AS total_records, count(outlier) AS outlier_count,
    round_even(10000 * count(outlier) / nullif(count(*), 0), 0) / 100 AS outlier_percentage,
    min(outlier)::DOUBLE AS min_yield, max(outlier)::DOUBLE AS max_yield, avg(outlier) AS avg_yield
FROM judged
