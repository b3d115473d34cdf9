SELECT row_number() OVER (ORDER BY count(*) DESC, flag_ordinal)::INTEGER AS position,
    'Post-Cleaning Summary' AS analysis_type, data_quality_flag, count(*) AS record_count,
    ((20000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 100)::DECIMAL(5, 2) AS percentage
FROM cleaned
GROUP BY flag_ordinal, data_quality_flag
