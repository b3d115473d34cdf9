SELECT unnest(range(1, 11))::INTEGER AS position,
    unnest(['crop', 'crop_year', 'season', 'state', 'area', 'production', 'annual_rainfall',
        'fertilizer', 'pesticide', 'yield']) AS column_name,
    unnest(types) AS data_type,
    if(unnest(types) = 'string', 'text', 'number') AS kind,
    unnest(filled) AS non_missing, total_rows - unnest(filled) AS missing,
    total_rows, 10 AS total_columns
FROM (
    SELECT count(*) AS total_rows,
        [count(crop), count(crop_year), count(season), count(state), count(area), count(production),
            count(annual_rainfall), count(fertilizer), count(pesticide), count(yield)] AS filled,
        ['string', 'int', 'string', 'string', 'decimal(15,2)', 'bigint', 'decimal(10,2)',
            'decimal(15,2)', 'decimal(15,2)', 'decimal(15,6)'] AS types
    FROM clean
)
