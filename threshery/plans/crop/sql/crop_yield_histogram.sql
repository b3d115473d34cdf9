WITH placed AS (
    SELECT (yield * 1000000::DECIMAL(20))::BIGINT AS millionths,
        if(min(yield) OVER () = max(yield) OVER (), 500000, 0) AS widening,
        min(millionths) OVER () - widening AS low,
        max(millionths) OVER () + widening - low AS span,
        (98 * (millionths - low) + span - 1) // (2 * span) AS bin
    FROM measured
)
SELECT bin::INTEGER AS bin,
    (low + (bin - 0.5e0) * span / 49) / 1e6 AS lower_edge,
    (low + (bin + 0.5e0) * span / 49) / 1e6 AS upper_edge,
    count(millionths) AS frequency
FROM (SELECT low, span, unnest(range(50)) AS bin FROM (FROM placed LIMIT 1))
LEFT JOIN placed USING (low, span, bin)
GROUP BY ALL
