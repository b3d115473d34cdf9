SELECT row_number() OVER (ORDER BY flag_ordinal, crop_year DESC NULLS LAST, id) AS position,
    * EXCLUDE (id, flag_ordinal)
FROM cleaned
WHERE flag_ordinal > 1
