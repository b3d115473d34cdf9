WITH scored AS (
    SELECT line_id, (value - avg(value) OVER own) / nullif(stddev_pop(value) OVER own, 0) AS z
    FROM (
        SELECT line_id, unnest(range(6)) AS nutrient, unnest(doubles[4:9]) AS value
        FROM csv_records
    )
    WINDOW own AS (PARTITION BY nutrient)
)
SELECT texts[2] AS item, doubles[4] AS calories, doubles[5] AS total_fat, doubles[6] AS protein,
    doubles[7] AS carbohydrates, doubles[8] AS sodium, doubles[9] AS sugars
FROM csv_records
WHERE line_id IN (SELECT line_id FROM scored WHERE round(abs(z), 11) > 3)
