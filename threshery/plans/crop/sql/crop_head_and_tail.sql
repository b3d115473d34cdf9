SELECT section, row_number() OVER (PARTITION BY section ORDER BY id)::INTEGER AS position,
    * EXCLUDE (section)
FROM (
    (SELECT 'head' AS section, * FROM clean ORDER BY id LIMIT 6)
    UNION ALL
    (SELECT 'tail' AS section, * FROM clean ORDER BY id DESC LIMIT 6)
)
