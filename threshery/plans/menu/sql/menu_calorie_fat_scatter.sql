WITH ranged AS (
    SELECT total_fat AS x, calories::DOUBLE AS y,
        if(min(x) OVER () = max(x) OVER (), x - 0.5, min(x) OVER ()) AS low_x,
        if(min(y) OVER () = max(y) OVER (), y - 0.5, min(y) OVER ()) AS low_y,
        coalesce(nullif(max(x) OVER () - min(x) OVER (), 0), 1) AS span_x,
        coalesce(nullif(max(y) OVER () - min(y) OVER (), 0), 1) AS span_y
    FROM menu_items
    WHERE isfinite(total_fat) AND calories IS NOT NULL
)
SELECT least(floor(30 * (x - low_x) / span_x), 29)::INTEGER AS bin_x,
    least(floor(30 * (y - low_y) / span_y), 29)::INTEGER AS bin_y,
    low_x + (bin_x + 0.5) * span_x / 30 AS x_center,
    low_y + (bin_y + 0.5) * span_y / 30 AS y_center,
    count(*) AS frequency
FROM ranged
GROUP BY ALL
