WITH deciding AS (
    SELECT *
    FROM crop_reviews
    WHERE verdict IN (SELECT data_quality_flag FROM flags)
    QUALIFY row_number() OVER (
        PARTITION BY raw_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC
    ) = 1
)
SELECT id AS raw_id, coalesce(corrected_yield, yield) AS yield,
    coalesce(verdict, data_quality_flag) AS data_quality_flag, review_id
FROM cleaned
LEFT JOIN deciding ON raw_id = id
