WITH plotted AS (SELECT * FROM binned WHERE variable <= 4)
SELECT x.column_name AS col_x, y.column_name AS col_y, x.bin AS bin_x, y.bin AS bin_y,
    count(*) AS frequency
FROM plotted AS x
JOIN plotted AS y USING (row_id)
GROUP BY ALL
