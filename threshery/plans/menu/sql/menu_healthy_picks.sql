SELECT category,
    row_number() OVER (
        PARTITION BY category ORDER BY protein_per_100cal DESC, row_id
    )::INTEGER AS position,
    row_id, item, protein_per_100cal, sodium
FROM ratios
WHERE category IS NOT NULL AND protein IS NOT NULL AND sodium IS NOT NULL AND calories > 0
    AND row_id NOT IN (
        SELECT row_id FROM nutrients WHERE column_name = 'sodium' AND is_z_outlier AND z > 0
    )
QUALIFY position <= 5
