SELECT column_name AS nutrient, count(value) AS n,
    min(value) FILTER (NOT is_flier) AS lower_whisker, q1, median(value) AS median, q3,
    max(value) FILTER (NOT is_flier) AS upper_whisker, count(*) FILTER (is_flier) AS flier_count
FROM variable_names
LEFT JOIN nutrients USING (variable, column_name)
WHERE variable <= 6
GROUP BY ALL
