WITH pairs AS (
    SELECT x.variable AS col_x, y.variable AS col_y, x.value AS x, y.value AS y
    FROM complete_numbers AS x
    JOIN complete_numbers AS y USING (id)
)
SELECT col_x, col_y, nullif(corr(x, y), 'nan'::DOUBLE) AS r, count(x) AS n
FROM (SELECT variable AS col_x, unnest(list(variable) OVER ()) AS col_y FROM variables)
LEFT JOIN pairs USING (col_x, col_y)
GROUP BY ALL
