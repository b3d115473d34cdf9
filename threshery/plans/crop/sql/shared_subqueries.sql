-- Subqueries that every statement in this folder may use.
WITH flags (flag_ordinal, data_quality_flag, cleaning_notes) AS (
    VALUES
        (1, 'clean', 'Clean data'),
        (2, 'outlier', 'Negative yield - data error'),
        (3, 'zero_yield', 'Zero yield - investigate crop failure or data entry error'),
        (4, 'extreme_value', 'Extreme yield value - requires validation')
),
cleaned AS (
    SELECT * EXCLUDE (created_at)
        REPLACE (trim(crop, ' ') AS crop, trim(season, ' ') AS season, trim(state, ' ') AS state)
    FROM crop_yield_raw
    JOIN flags ON flag_ordinal = if(yield < 0, 2, if(yield = 0, 3, if(yield > 1000, 4, 1)))
),
clean AS (
    SELECT * EXCLUDE (flag_ordinal, data_quality_flag, cleaning_notes)
    FROM cleaned
    WHERE flag_ordinal = 1
),
-- The extra decimals keep interpolated quartiles exact.
measured AS (
    SELECT *, yield::DECIMAL(18, 9) AS fine_yield FROM clean WHERE yield IS NOT NULL
),
variables AS (
    SELECT unnest(range(1, 8)) AS variable_order,
        unnest(['crop_year', 'area', 'production', 'annual_rainfall', 'fertilizer', 'pesticide',
            'yield']) AS variable
),
numbers AS (
    SELECT *
    FROM (
        SELECT id, yield,
            unnest(range(1, 8)) AS variable_order,
            unnest([crop_year, area, production, annual_rainfall, fertilizer, pesticide,
                yield::DECIMAL(27, 8)]) AS value
        FROM clean
    )
    JOIN variables USING (variable_order)
),
complete_numbers AS (
    SELECT id, variable, variable_order, value::DOUBLE AS value, yield::DOUBLE AS yield
    FROM numbers
    QUALIFY count(numbers.value) OVER (PARTITION BY id) = 7
),
yield_correlations AS (
    SELECT variable, variable_order, nullif(corr(value, yield), 'nan'::DOUBLE) AS r
    FROM variables
    LEFT JOIN complete_numbers USING (variable, variable_order)
    GROUP BY ALL
),
points AS (
    SELECT variable AS predictor, value AS x, yield AS y
    FROM numbers
    WHERE variable IN ('area', 'annual_rainfall', 'fertilizer') AND value + yield IS NOT NULL
),
-- Clean yield per season, state and crop. The mean is exact to 24 decimals, so equal means tie.
name_summaries AS (
    SELECT dimension, name, count(*) AS count,
        sum((yield * 1000000::DECIMAL(20))::HUGEINT) * 1000000000000000000 // count(yield) AS score,
        avg(yield) AS avg_yield,
        median(yield::DOUBLE) AS median_yield,
        stddev_samp(yield) AS sd_yield,
        min(yield)::DOUBLE AS min_yield,
        max(yield)::DOUBLE AS max_yield,
        coalesce(sum(production), 0)::DOUBLE AS total_production,
        coalesce(sum(area), 0)::DOUBLE AS total_area,
        avg(annual_rainfall) AS avg_rainfall
    FROM (
        SELECT *, unnest(['season', 'state', 'crop']) AS dimension,
            unnest([season, state, crop]) AS name
        FROM clean
    )
    GROUP BY ALL
),
csv_records AS (
    SELECT *,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM crop_csv_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name) AND trim(line, e' \t') <> ''
),
checked_records AS (
    SELECT line_id, file_name, line,
        texts[1] AS crop,
        try_cast(integers[2] AS INTEGER) AS crop_year,
        texts[3] AS season,
        texts[4] AS state,
        try_cast(decimals[5] AS DECIMAL(15, 2)) AS area,
        try_cast(integers[6] AS BIGINT) AS production,
        try_cast(decimals[7] AS DECIMAL(10, 2)) AS annual_rainfall,
        try_cast(decimals[8] AS DECIMAL(15, 2)) AS fertilizer,
        try_cast(decimals[9] AS DECIMAL(15, 2)) AS pesticide,
        try_cast(decimals[10] AS DECIMAL(15, 6)) AS yield,
        CASE
            WHEN len(texts) <> 10 THEN ['field_count', NULL]
            WHEN texts[2] NOTNULL AND crop_year ISNULL THEN ['bad_number', 'crop_year']
            WHEN texts[5] NOTNULL AND area ISNULL THEN ['bad_number', 'area']
            WHEN texts[6] NOTNULL AND production ISNULL THEN ['bad_number', 'production']
            WHEN texts[7] NOTNULL AND annual_rainfall ISNULL THEN ['bad_number', 'annual_rainfall']
            WHEN texts[8] NOTNULL AND fertilizer ISNULL THEN ['bad_number', 'fertilizer']
            WHEN texts[9] NOTNULL AND pesticide ISNULL THEN ['bad_number', 'pesticide']
            WHEN texts[10] NOTNULL AND yield ISNULL THEN ['bad_number', 'yield']
            WHEN length(crop) > 100 THEN ['text_too_long', 'crop']
            WHEN length(season) > 50 THEN ['text_too_long', 'season']
            WHEN length(state) > 100 THEN ['text_too_long', 'state']
        END AS fault
    FROM (
        SELECT *,
            [if(field IN ('', 'NA'), NULL, field) FOR field IN fields] AS texts,
            [regexp_extract(field, '^ *([+-]?\d+) *$', 1) FOR field IN fields] AS integers,
            [
                regexp_extract(field, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                FOR field IN fields
            ] AS decimals
        FROM csv_records
    )
)
