SELECT row_id, item, protein_per_100cal, fat_protein_ratio
FROM ratios
