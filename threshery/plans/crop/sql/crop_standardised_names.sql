WITH usual AS (
    SELECT column_name, spelling,
        first(spelling) OVER (
            PARTITION BY column_name,
                lower(trim(regexp_replace(spelling, '[ \t\x{A0}]+', ' ', 'g'), ' '))
            ORDER BY count(*) DESC, spelling
        ) AS name
    FROM cleaned UNPIVOT (spelling FOR column_name IN (crop, season, state))
    GROUP BY column_name, spelling
)
SELECT id,
    (SELECT name FROM usual WHERE column_name = 'crop' AND spelling = cleaned.crop) AS crop,
    crop_year,
    (SELECT name FROM usual WHERE column_name = 'season' AND spelling = cleaned.season) AS season,
    (SELECT name FROM usual WHERE column_name = 'state' AND spelling = cleaned.state) AS state
FROM cleaned
