WITH pairs AS (
    SELECT x.column_name AS col_x, y.column_name AS col_y, x.value AS x, y.value AS y
    FROM variables AS x
    JOIN variables AS y USING (row_id)
)
SELECT col_x, col_y, nullif(corr(x, y), 'nan'::DOUBLE) AS r, count(x + y) AS n
FROM (SELECT column_name AS col_x, unnest(list(column_name) OVER ()) AS col_y FROM variable_names)
LEFT JOIN pairs USING (col_x, col_y)
GROUP BY ALL
