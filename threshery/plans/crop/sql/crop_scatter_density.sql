WITH in_millionths AS (
    SELECT predictor, (x * 1000000)::HUGEINT AS x, (y * 1000000::DECIMAL(20))::HUGEINT AS y
    FROM points
),
ranged AS (
    SELECT *,
        if(min(x) OVER plot = max(x) OVER plot, x - 500000, min(x) OVER plot) AS low_x,
        if(min(y) OVER plot = max(y) OVER plot, y - 500000, min(y) OVER plot) AS low_y,
        coalesce(nullif(max(x) OVER plot - min(x) OVER plot, 0), 1000000) AS span_x,
        coalesce(nullif(max(y) OVER plot - min(y) OVER plot, 0), 1000000) AS span_y
    FROM in_millionths
    WINDOW plot AS (PARTITION BY predictor)
)
SELECT predictor,
    least(30 * (x - low_x) // span_x, 29)::INTEGER AS bin_x,
    least(30 * (y - low_y) // span_y, 29)::INTEGER AS bin_y,
    (low_x + (bin_x + 0.5e0) * span_x / 30) / 1e6 AS x_center,
    (low_y + (bin_y + 0.5e0) * span_y / 30) / 1e6 AS y_center,
    count(*) AS frequency
FROM ranged
GROUP BY ALL
