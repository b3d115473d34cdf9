WITH spellings AS (
    SELECT column_name, spelling, count(*) AS frequency,
        lower(trim(regexp_replace(spelling, '[ \t\x{A0}]+', ' ', 'g'), ' ')) AS folded
    FROM cleaned UNPIVOT (spelling FOR column_name IN (crop, season, state))
    GROUP BY column_name, spelling
)
SELECT column_name, spelling, frequency,
    first(spelling) OVER (alike ORDER BY frequency DESC, spelling) AS usual_spelling
FROM spellings
WINDOW alike AS (PARTITION BY column_name, folded)
QUALIFY count(*) OVER alike > 1
