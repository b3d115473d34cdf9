SELECT crop, count(*) AS records, count(*) FILTER (flag_ordinal > 1) AS flagged_records,
    avg(yield) AS raw_avg_yield, stddev_pop(yield) AS raw_std_dev,
    avg(yield) FILTER (flag_ordinal = 1) AS clean_avg_yield,
    stddev_pop(yield) FILTER (flag_ordinal = 1) AS clean_std_dev
FROM cleaned
GROUP BY crop
