SELECT trim(state, ' ') AS state, count(*) AS records,
    count(*) FILTER (
        crop <> trim(crop, ' ') OR season <> trim(season, ' ') OR state <> trim(state, ' ')
    ) AS padded_records,
    count(*) FILTER (
        crop || crop_year || season || state || area || production || annual_rainfall
            || fertilizer || pesticide || yield IS NULL
    ) AS incomplete_records,
    count(*) FILTER (yield <= 0 OR yield > 1000) AS flagged_records,
    count(*) - count(DISTINCT (trim(crop, ' '), crop_year, trim(season, ' '), 1))
        AS surplus_key_records,
    count(*) FILTER (
        area > 0 AND production = 0 OR production > 0 AND (area = 0 OR area > 0 AND yield = 0)
    ) AS inconsistent_records
FROM crop_yield_raw
GROUP BY 1
