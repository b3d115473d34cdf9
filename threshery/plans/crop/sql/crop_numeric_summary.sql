SELECT variable, min(x) AS min, quantile_cont(x, 0.25) AS q25, median(x) AS median,
    avg(value) AS mean, quantile_cont(x, 0.75) AS q75, max(x) AS max,
    count(id) - count(x) AS missing
FROM variables
LEFT JOIN (SELECT *, value::DOUBLE AS x FROM numbers) USING (variable)
GROUP BY variable
