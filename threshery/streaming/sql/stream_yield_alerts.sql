WITH fences AS (
    SELECT crop,
        quantile_cont(yield::DECIMAL(18, 9), 0.25) AS q1,
        quantile_cont(yield::DECIMAL(18, 9), 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM observations
    WHERE data_quality_flag = 'clean'
    GROUP BY crop
)
SELECT report_id, crop, yield, low::DOUBLE AS lower_bound, high::DOUBLE AS upper_bound
FROM reports
JOIN fences USING (crop)
WHERE yield NOT BETWEEN low AND high
