WITH header AS (
    SELECT generate_subscripts(fields, 1) AS position, unnest(fields) AS raw_name
    FROM (FROM csv_lines ORDER BY line_id LIMIT 1)
),
cells AS (
    SELECT generate_subscripts(texts, 1) AS position, unnest(texts) AS as_text,
        unnest(integers) AS as_integer, unnest(doubles) AS as_double, unnest(booleans) AS as_boolean
    FROM csv_records
)
SELECT position::INTEGER AS position, raw_name,
    translate(lower(raw_name), ' ()/%', '_') AS column_name,
    CASE count(as_text)
        WHEN 0 THEN 'double'
        WHEN count(as_integer) THEN 'bigint'
        WHEN count(as_double) THEN 'double'
        WHEN count(as_boolean) THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    count(as_text) AS non_missing
FROM header
LEFT JOIN cells USING (position)
GROUP BY position, raw_name
