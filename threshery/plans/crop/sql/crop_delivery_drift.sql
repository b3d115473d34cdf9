WITH yields AS (
    SELECT *
    FROM (
        SELECT crop, yield::DOUBLE AS yield, false AS is_delivered FROM cleaned
        UNION ALL
        SELECT trim(crop, ' '), yield, true FROM (SELECT DISTINCT * FROM crop_deliveries)
    )
    WHERE crop IS NOT NULL AND yield > 0
),
shares AS (
    SELECT *,
        sum(1 - is_delivered::INTEGER) OVER so_far / nullif(sum(1 - is_delivered::INTEGER) OVER own, 0)
            - sum(is_delivered::INTEGER) OVER so_far / sum(is_delivered::INTEGER) OVER own AS gap
    FROM yields
    WINDOW own AS (PARTITION BY crop), so_far AS (PARTITION BY crop ORDER BY yield)
)
SELECT crop,
    count(*) FILTER (NOT is_delivered) AS history_records,
    count(*) FILTER (is_delivered) AS delivered_records,
    median(yield) FILTER (NOT is_delivered) AS history_median,
    median(yield) FILTER (is_delivered) AS delivered_median,
    delivered_median / history_median AS median_ratio,
    max(abs(gap)) AS distance,
    distance > 1.63 * sqrt(count(*) / (history_records * delivered_records)) AS drifted
FROM shares
GROUP BY crop
HAVING delivered_records > 0
