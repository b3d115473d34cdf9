WITH leaders AS (
    SELECT dimension, nullif(nullif(trim(spelling, e' \t'), ''), 'NA') AS name
    FROM (
        SELECT yield, unnest(['season', 'state', 'crop']) AS dimension,
            unnest([season, state, crop]) AS spelling
        FROM clean
    )
    GROUP BY dimension, name
    HAVING dimension = 'season' OR count(*) >= 50
    QUALIFY row_number() OVER (
        PARTITION BY dimension ORDER BY round(avg(yield), 11) DESC NULLS LAST, name NULLS LAST
    ) = 1
)
SELECT count(*) AS total_records,
    round_even(round(avg(yield) * 100, 9), 0) / 100 AS avg_yield,
    round_even((min(yield) * 100)::DOUBLE, 0) / 100 AS min_yield,
    round_even((max(yield) * 100)::DOUBLE, 0) / 100 AS max_yield,
    (SELECT name FROM leaders WHERE dimension = 'season') AS top_season,
    (SELECT name FROM leaders WHERE dimension = 'state') AS top_state,
    (SELECT name FROM leaders WHERE dimension = 'crop') AS top_crop
FROM clean
