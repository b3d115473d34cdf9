SELECT 'Clean Data Statistics' AS analysis_type, count(*) AS clean_records,
    count(DISTINCT crop) AS unique_crops, count(DISTINCT state) AS unique_states,
    min(yield) AS min_yield, max(yield) AS max_yield, avg(yield) AS avg_yield,
    stddev_pop(yield) AS std_dev_yield
FROM clean
