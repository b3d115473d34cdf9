SELECT state, crop, season, count(*) AS years, min(crop_year) AS first_year,
    max(crop_year) AS last_year, avg(level) AS avg_yield, regr_slope(level, crop_year) AS slope
FROM (
    SELECT state, crop, season, crop_year, avg(yield) AS level
    FROM measured
    WHERE crop_year IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING years >= 2
