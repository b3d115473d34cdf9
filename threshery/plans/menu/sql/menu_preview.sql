SELECT row_number() OVER (ORDER BY row_id)::INTEGER AS position, *
FROM menu_items
QUALIFY position <= 5
