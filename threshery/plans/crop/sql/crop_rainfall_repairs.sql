WITH usual AS (
    SELECT state, crop_year, annual_rainfall AS suggested_rainfall, count(*) AS supporting_records
    FROM cleaned
    WHERE state <> '' AND annual_rainfall >= 0
    GROUP BY state, crop_year, annual_rainfall
    QUALIFY row_number() OVER (
        PARTITION BY state, crop_year ORDER BY supporting_records DESC, suggested_rainfall
    ) = 1
)
SELECT id, state, crop_year, annual_rainfall, suggested_rainfall,
    coalesce(supporting_records, 0) AS supporting_records
FROM cleaned
LEFT JOIN usual USING (state, crop_year)
WHERE annual_rainfall IS NULL OR annual_rainfall < 0 OR annual_rainfall <> suggested_rainfall
