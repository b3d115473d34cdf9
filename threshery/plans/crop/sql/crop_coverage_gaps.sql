SELECT state, crop, season, (year + 1)::INTEGER AS gap_start, (next_year - 1)::INTEGER AS gap_end,
    next_year - year - 1 AS missing_years
FROM (
    SELECT state, crop, season, crop_year::BIGINT AS year,
        lead(year) OVER (PARTITION BY state, crop, season ORDER BY crop_year) AS next_year
    FROM cleaned
)
WHERE next_year > year + 1
