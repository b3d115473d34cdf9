WITH fenced AS (
    SELECT yield,
        quantile_cont(yield::DECIMAL(18, 9), 0.25) FILTER (yield > 0) OVER ()::DECIMAL(24, 9) AS q1,
        quantile_cont(yield::DECIMAL(18, 9), 0.75) FILTER (yield > 0) OVER ()::DECIMAL(24, 9) AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM crop_yield_raw
)
SELECT 'Outlier Analysis' AS analysis_type, max(q1)::DOUBLE AS q1, max(q3)::DOUBLE AS q3,
    max(low)::DOUBLE AS lower_bound, max(high)::DOUBLE AS upper_bound,
    count(*) FILTER (yield NOT BETWEEN low AND high) AS outlier_count
FROM fenced
