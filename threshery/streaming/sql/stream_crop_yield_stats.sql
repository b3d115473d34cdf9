SELECT crop, count(*) AS records, min(yield) AS min_yield, max(yield) AS max_yield,
    avg(yield) AS avg_yield, stddev_pop(yield) AS std_dev_yield
FROM observations
WHERE data_quality_flag = 'clean'
GROUP BY crop
