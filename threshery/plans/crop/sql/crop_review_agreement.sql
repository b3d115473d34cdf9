WITH deciding AS (
    SELECT *
    FROM crop_reviews
    WHERE verdict IN (SELECT data_quality_flag FROM flags)
    QUALIFY row_number() OVER (
        PARTITION BY raw_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC
    ) = 1
)
SELECT data_quality_flag, count(*) AS records, count(verdict) AS reviewed,
    count(*) FILTER (verdict = data_quality_flag) AS confirmed,
    count(*) FILTER (verdict <> data_quality_flag) AS overruled,
    count(corrected_yield) AS corrected
FROM cleaned
LEFT JOIN deciding ON raw_id = id
GROUP BY data_quality_flag
