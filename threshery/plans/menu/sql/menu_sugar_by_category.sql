SELECT row_number() OVER (ORDER BY avg(sugars) NULLS LAST, category)::INTEGER AS position,
    category, avg(sugars) AS avg_sugars
FROM menu_items
WHERE category IS NOT NULL
GROUP BY category
