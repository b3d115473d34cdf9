SELECT 'Yield Distribution' AS analysis_type, count(*) AS total_records,
    min(yield) AS min_yield, max(yield) AS max_yield, avg(yield) AS avg_yield,
    stddev_pop(yield) AS std_dev_yield,
    count(*) FILTER (data_quality_flag = 'zero_yield') AS zero_yield_count,
    count(*) FILTER (data_quality_flag = 'extreme_value') AS extreme_high_yield_count
FROM cleaned
