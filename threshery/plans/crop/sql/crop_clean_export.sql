SELECT
    row_number() OVER (
        ORDER BY crop_year NULLS FIRST, state NULLS FIRST, crop NULLS FIRST, id
    ) AS position,
    * EXCLUDE (id)
FROM clean
