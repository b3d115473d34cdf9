SELECT row_id, item, column_name AS nutrient, value, if(value < q1, 'low', 'high') AS side
FROM nutrients
WHERE is_flier
