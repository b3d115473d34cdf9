WITH boxed AS (
    SELECT season, yield::DOUBLE AS value,
        quantile_cont(fine_yield, 0.25) OVER (PARTITION BY season) AS q1,
        quantile_cont(fine_yield, 0.75) OVER (PARTITION BY season) AS q3,
        yield BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_within
    FROM measured
)
SELECT season, count(*) AS n, min(value) FILTER (is_within) AS lower_whisker, q1::DOUBLE AS q1,
    median(value) AS median, q3::DOUBLE AS q3, max(value) FILTER (is_within) AS upper_whisker,
    count(*) FILTER (NOT is_within) AS flier_count
FROM boxed
GROUP BY ALL
