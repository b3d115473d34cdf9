WITH entries AS (
    SELECT *,
        [area, production, annual_rainfall, fertilizer, pesticide, yield]::VARCHAR AS content,
        row_number() OVER (ORDER BY reported_at NULLS FIRST, report_id NULLS FIRST) AS turn
    FROM (
        (
            FROM cleaned
            QUALIFY id = max(id) OVER (PARTITION BY crop, crop_year, season, state)
        )
        UNION ALL BY NAME
        SELECT DISTINCT * REPLACE (
            trim(crop, ' ') AS crop, trim(season, ' ') AS season, trim(state, ' ') AS state
        )
        FROM crop_deliveries
    )
),
opening AS (
    FROM entries
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY crop, crop_year, season, state ORDER BY turn)
)
SELECT crop, crop_year, season, state, row_number() OVER own AS version,
    area, production, annual_rainfall, fertilizer, pesticide, yield, report_id,
    reported_at AS valid_from,
    lead(reported_at) OVER own AS valid_to,
    lead(turn) OVER own IS NULL AS is_current
FROM opening
WINDOW own AS (PARTITION BY crop, crop_year, season, state ORDER BY turn)
