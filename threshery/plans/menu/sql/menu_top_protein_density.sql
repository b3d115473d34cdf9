SELECT row_number() OVER (ORDER BY protein_per_100cal DESC NULLS LAST, row_id)::INTEGER AS position,
    row_id, item, protein_per_100cal
FROM ratios
QUALIFY position <= 5
