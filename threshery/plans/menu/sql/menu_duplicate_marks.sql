SELECT row_id,
    row_id > min(row_id) OVER (
        PARTITION BY category, item, serving_size, calories, nullif(total_fat, 'nan'::DOUBLE),
            protein, carbohydrates, sodium, sugars, nullif(saturated_fat, 'nan'::DOUBLE),
            nullif(fiber, 'nan'::DOUBLE), cholesterol, iron__dv, servings, caffeine_mgcup,
            vegetarian
    ) AS is_duplicate
FROM menu_items
