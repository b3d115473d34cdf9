WITH frequencies AS (
    SELECT column_name, value, count(*) AS frequency
    FROM menu_items
    UNPIVOT (value FOR column_name IN (category, item, serving_size, caffeine_mgcup))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(frequency), 0)::BIGINT AS count, count(value) AS unique_count,
    first(value ORDER BY frequency DESC, value) AS top_value,
    max(frequency) AS top_frequency
FROM unnest(['category', 'item', 'serving_size', 'caffeine_mgcup']) AS texts (column_name)
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
