WITH placed AS (
    SELECT ln(yield + 1) AS logged,
        if(min(yield) OVER () = max(yield) OVER (), 0.5, 0) AS widening,
        min(logged) OVER () - widening AS low,
        max(logged) OVER () + widening - low AS span,
        ceil(round(49 * (logged - low) / span, 12) - 0.5)::BIGINT AS bin
    FROM measured
)
SELECT bin::INTEGER AS bin, low + (bin - 0.5) * span / 49 AS lower_edge,
    low + (bin + 0.5) * span / 49 AS upper_edge, count(logged) AS frequency
FROM (SELECT low, span, unnest(range(50)) AS bin FROM (FROM placed LIMIT 1))
LEFT JOIN placed USING (low, span, bin)
GROUP BY ALL
