SELECT unnest(range(1, 17))::INTEGER AS position,
    unnest(['category', 'item', 'serving_size', 'calories', 'total_fat', 'protein', 'carbohydrates',
        'sodium', 'sugars', 'saturated_fat', 'fiber', 'cholesterol', 'iron__dv', 'servings',
        'caffeine_mgcup', 'vegetarian']) AS column_name,
    unnest(types) AS data_type,
    coalesce(map {'string': 'text', 'boolean': 'other'}[unnest(types)], 'number') AS kind,
    unnest(filled) AS non_missing, total_rows - unnest(filled) AS missing,
    total_rows, 16 AS total_columns
FROM (
    SELECT count(*) AS total_rows,
        [count(category), count(item), count(serving_size), count(calories),
            count(*) FILTER (NOT isnan(total_fat)), count(protein), count(carbohydrates),
            count(sodium), count(sugars), count(*) FILTER (NOT isnan(saturated_fat)),
            count(*) FILTER (NOT isnan(fiber)), count(cholesterol), count(iron__dv),
            count(servings), count(caffeine_mgcup), count(vegetarian)] AS filled,
        ['string', 'string', 'string', 'bigint', 'double', 'bigint', 'bigint', 'bigint', 'bigint',
            'double', 'double', 'bigint', 'bigint', 'bigint', 'string', 'boolean'] AS types
    FROM menu_items
)
