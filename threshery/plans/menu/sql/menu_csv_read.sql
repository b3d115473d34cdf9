SELECT file_name, texts[1] AS category, texts[2] AS item, texts[3] AS serving_size,
    integers[4] AS calories, doubles[5] AS total_fat, integers[6] AS protein,
    integers[7] AS carbohydrates, integers[8] AS sodium, integers[9] AS sugars,
    doubles[10] AS saturated_fat, doubles[11] AS fiber, integers[12] AS cholesterol,
    integers[13] AS iron__dv, integers[14] AS servings, texts[15] AS caffeine_mgcup,
    booleans[16] AS vegetarian
FROM csv_records
