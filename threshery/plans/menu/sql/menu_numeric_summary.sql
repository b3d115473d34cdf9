SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q25, median(value) AS median,
    quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM variable_names
LEFT JOIN variables USING (variable, column_name)
WHERE variable <= 11
GROUP BY column_name
