SELECT crop_year, avg(yield) AS avg_yield, median(yield::DOUBLE) AS median_yield, count(*) AS count
FROM clean
GROUP BY crop_year
