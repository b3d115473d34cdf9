SELECT make_timestamp(epoch_us(created_at))::DATE AS load_day, data_quality_flag,
    count(*) AS record_count, count(*) - count(yield) AS missing_yield_count
FROM observations
WHERE created_at IS NOT NULL
GROUP BY ALL
