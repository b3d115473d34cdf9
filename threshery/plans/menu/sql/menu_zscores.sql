SELECT row_id, item, zs[1] AS calories_z, zs[2] AS total_fat_z, zs[3] AS protein_z,
    zs[4] AS carbohydrates_z, zs[5] AS sodium_z, zs[6] AS sugars_z, is_outlier
FROM (
    SELECT row_id, item, list(z ORDER BY variable) AS zs, bool_or(is_z_outlier) AS is_outlier
    FROM nutrients
    GROUP BY ALL
)
