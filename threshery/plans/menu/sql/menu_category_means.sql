SELECT category, avg(if(isfinite(COLUMNS(* EXCLUDE category)), COLUMNS(* EXCLUDE category), NULL))
FROM (SELECT * EXCLUDE (row_id, item, serving_size, caffeine_mgcup, vegetarian) FROM menu_items)
WHERE category IS NOT NULL
GROUP BY category
