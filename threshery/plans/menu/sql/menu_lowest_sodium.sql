SELECT row_number() OVER (ORDER BY sodium NULLS LAST, row_id)::INTEGER AS position,
    row_id, item, sodium
FROM menu_items
QUALIFY position <= 5
