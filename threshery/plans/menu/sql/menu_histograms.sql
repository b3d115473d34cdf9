SELECT column_name, bin, low + bin * span / 30 AS lower_edge,
    low + (bin + 1) * span / 30 AS upper_edge, count(value) AS frequency
FROM (
    SELECT *, unnest(range(30))::INTEGER AS bin
    FROM (SELECT DISTINCT column_name, low, span FROM binned)
)
LEFT JOIN binned USING (column_name, low, span, bin)
GROUP BY ALL
