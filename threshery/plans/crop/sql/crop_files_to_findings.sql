WITH loaded AS (
    SELECT *, coalesce(yield > 0 AND yield <= 1000, true) AS is_clean
    FROM checked_records
    WHERE fault IS NULL
),
leaders AS (
    SELECT dimension, nullif(nullif(trim(spelling, e' \t'), ''), 'NA') AS name
    FROM (
        SELECT yield, unnest(['state', 'crop']) AS dimension, unnest([state, crop]) AS spelling
        FROM loaded
        WHERE is_clean
    )
    GROUP BY dimension, name
    HAVING count(*) >= 50
    QUALIFY row_number() OVER (
        PARTITION BY dimension ORDER BY round(avg(yield), 11) DESC NULLS LAST, name NULLS LAST
    ) = 1
)
SELECT (SELECT count(*) FROM crop_csv_lines) AS lines_read,
    (SELECT count(*) FROM crop_csv_lines) - (SELECT count(*) FROM csv_records) AS lines_skipped,
    (SELECT count(fault) FROM checked_records) AS lines_rejected,
    count(*) FILTER (NOT is_clean) AS rows_flagged,
    count(*) FILTER (is_clean) AS rows_clean,
    avg(yield) FILTER (is_clean) AS avg_yield,
    (SELECT name FROM leaders WHERE dimension = 'crop') AS top_crop,
    (SELECT name FROM leaders WHERE dimension = 'state') AS top_state
FROM loaded
