WITH judged AS (
    SELECT data_quality_flag,
        quantile_cont(yield::DECIMAL(18, 9), 0.25) FILTER (yield > 0) OVER ()::DECIMAL(24, 9) AS q1,
        quantile_cont(yield::DECIMAL(18, 9), 0.75) FILTER (yield > 0) OVER ()::DECIMAL(24, 9) AS q3,
        (yield NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) IS TRUE AS iqr_outlier,
        (yield - avg(yield) OVER ()) / nullif(stddev_pop(yield) OVER (), 0) AS z
    FROM cleaned
    WHERE yield IS NOT NULL
)
SELECT data_quality_flag, iqr_outlier, (round(abs(z), 11) > 3) IS TRUE AS z_outlier,
    count(*) AS records
FROM judged
GROUP BY ALL
