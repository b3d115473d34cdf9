SELECT row_number() OVER (ORDER BY missing_count DESC, column_order)::INTEGER AS position,
    variable, missing_count
FROM (
    SELECT unnest(range(10)) AS column_order,
        unnest(['crop', 'crop_year', 'season', 'state', 'area', 'production', 'annual_rainfall',
            'fertilizer', 'pesticide', 'yield']) AS variable,
        count(*) - unnest([count(crop), count(crop_year), count(season), count(state), count(area),
            count(production), count(annual_rainfall), count(fertilizer), count(pesticide),
            count(yield)]) AS missing_count
    FROM clean
)
