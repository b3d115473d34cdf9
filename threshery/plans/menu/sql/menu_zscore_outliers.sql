SELECT row_id, item, calories, total_fat, protein, carbohydrates, sodium, sugars
FROM menu_items
WHERE row_id IN (SELECT row_id FROM nutrients WHERE is_z_outlier)
