SELECT
    coalesce(nullif(concat_ws('+',
        if(grouping(crop) = 0, 'crop', NULL),
        if(grouping(crop_year) = 0, 'crop_year', NULL),
        if(grouping(season) = 0, 'season', NULL),
        if(grouping(state) = 0, 'state', NULL)
    ), ''), 'total') AS level,
    crop, crop_year, season, state,
    count(*) AS count,
    avg(yield) AS avg_yield,
    median(yield::DOUBLE) AS median_yield,
    coalesce(sum(production), 0)::DOUBLE AS total_production,
    coalesce(sum(area), 0)::DOUBLE AS total_area
FROM clean
GROUP BY CUBE (crop, crop_year, season, state)
HAVING count(*) > 0
