WITH usual AS (
    SELECT column_name, spelling,
        first(spelling) OVER (
            PARTITION BY column_name,
                lower(trim(regexp_replace(spelling, '[ \t\x{A0}]+', ' ', 'g'), ' '))
            ORDER BY count(*) DESC, spelling
        ) AS name
    FROM cleaned UNPIVOT (spelling FOR column_name IN (crop, season, state))
    GROUP BY column_name, spelling
),
respelt AS (
    SELECT * EXCLUDE (flag_ordinal, data_quality_flag, cleaning_notes) REPLACE (
        (SELECT name FROM usual WHERE column_name = 'crop' AND spelling = crop) AS crop,
        (SELECT name FROM usual WHERE column_name = 'season' AND spelling = season) AS season,
        (SELECT name FROM usual WHERE column_name = 'state' AND spelling = state) AS state
    )
    FROM cleaned
),
kept AS (SELECT * EXCLUDE (id), min(id) AS id, count(*) AS copies FROM respelt GROUP BY ALL),
-- Every power is tried. Rounding the quotient keeps a value on a limit from slipping off it.
slips AS (
    SELECT id, round(yield::DOUBLE / 10 ** k, 12 + k::INTEGER) AS rescaled
    FROM kept, range(-30, 30) AS powers (k)
    WHERE area > 0 AND production > 0
        AND round(yield::DOUBLE * area / production / 10 ** k, 13) BETWEEN 0.8 AND 1.2
),
rainfall AS (
    SELECT state, crop_year, annual_rainfall AS commonest
    FROM kept
    WHERE state <> '' AND annual_rainfall >= 0
    GROUP BY state, crop_year, annual_rainfall
    QUALIFY row_number() OVER (PARTITION BY state, crop_year ORDER BY count(*) DESC, commonest) = 1
),
mended AS (
    SELECT id, crop, crop_year, season, state, area, production,
        if(annual_rainfall >= 0, annual_rainfall, commonest) AS annual_rainfall,
        fertilizer, pesticide,
        CASE
            WHEN area > 0 AND production > 0 AND coalesce(yield, 0) <= 0
                THEN production / area::DOUBLE
            ELSE coalesce(rescaled, yield::DOUBLE)
        END AS yield,
        copies
    FROM kept
    LEFT JOIN slips USING (id)
    LEFT JOIN rainfall USING (state, crop_year)
)
SELECT mended.*, data_quality_flag
FROM mended
JOIN flags ON flag_ordinal = if(yield < 0, 2, if(yield = 0, 3, if(yield > 1000, 4, 1)))
