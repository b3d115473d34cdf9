SELECT id, yield, low::DOUBLE AS q1, high::DOUBLE AS q3,
    yield NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS is_outlier
FROM (
    SELECT id, yield,
        quantile_cont(yield::DECIMAL(18, 9), 0.25) OVER () AS low,
        quantile_cont(yield::DECIMAL(18, 9), 0.75) OVER () AS high
    FROM clean
)
