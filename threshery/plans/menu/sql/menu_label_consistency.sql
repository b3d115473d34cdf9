SELECT count(*) AS total_records,
    count(*) FILTER (least(calories, fat, protein, carbohydrates, sodium, sugars) < 0)
        AS negative_nutrient,
    count(*) FILTER (sugars > carbohydrates) AS sugars_exceed_carbohydrates,
    count(*) FILTER (abs(calories - energy) > 20 + energy / 5) AS calories_do_not_add_up
FROM (
    SELECT *, if(isfinite(total_fat), total_fat, NULL) AS fat,
        9 * fat + 4 * protein::DOUBLE + 4 * carbohydrates::DOUBLE AS energy
    FROM menu_items
)
