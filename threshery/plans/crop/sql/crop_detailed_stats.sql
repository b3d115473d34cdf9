WITH in_hundredths AS (
    SELECT variable,
        round(avg(value * 100), 7) AS mean,
        quantile_cont(value * 100, 0.5)::DOUBLE AS median,
        round(stddev_samp(value * 100), 7) AS sd,
        min(value * 100)::DOUBLE AS min,
        max(value * 100)::DOUBLE AS max,
        quantile_cont(value * 100, 0.25)::DOUBLE AS q25,
        quantile_cont(value * 100, 0.75)::DOUBLE AS q75
    FROM numbers
    GROUP BY variable
),
rounded AS (
    SELECT variable || '_' || statistic AS name, round_even(hundredths, 0) / 100 AS value
    FROM in_hundredths UNPIVOT (hundredths FOR statistic IN (mean, median, sd, min, max, q25, q75))
)
SELECT *
FROM rounded PIVOT (any_value(value) FOR name IN (
    crop_year_mean, area_mean, production_mean, annual_rainfall_mean, fertilizer_mean,
    pesticide_mean, yield_mean,
    crop_year_median, area_median, production_median, annual_rainfall_median, fertilizer_median,
    pesticide_median, yield_median,
    crop_year_sd, area_sd, production_sd, annual_rainfall_sd, fertilizer_sd,
    pesticide_sd, yield_sd,
    crop_year_min, area_min, production_min, annual_rainfall_min, fertilizer_min,
    pesticide_min, yield_min,
    crop_year_max, area_max, production_max, annual_rainfall_max, fertilizer_max,
    pesticide_max, yield_max,
    crop_year_q25, area_q25, production_q25, annual_rainfall_q25, fertilizer_q25,
    pesticide_q25, yield_q25,
    crop_year_q75, area_q75, production_q75, annual_rainfall_q75, fertilizer_q75,
    pesticide_q75, yield_q75
))
