-- Subqueries that every statement in this folder may use.
WITH flags (flag_ordinal, data_quality_flag, cleaning_notes) AS (
    VALUES
        (1, 'clean', 'Clean data'),
        (2, 'outlier', 'Negative yield - data error'),
        (3, 'zero_yield', 'Zero yield - investigate crop failure or data entry error'),
        (4, 'extreme_value', 'Extreme yield value - requires validation')
),
observations AS (
    SELECT trim(crop, ' ') AS crop, yield, created_at, data_quality_flag
    FROM crop_yield_raw
    JOIN flags ON flag_ordinal = if(yield < 0, 2, if(yield = 0, 3, if(yield > 1000, 4, 1)))
),
reports AS (
    SELECT DISTINCT * EXCLUDE (flag_ordinal)
        REPLACE (trim(crop, ' ') AS crop, trim(season, ' ') AS season, trim(state, ' ') AS state)
    FROM crop_deliveries
    JOIN flags ON flag_ordinal = if(yield < 0, 2, if(yield = 0, 3, if(yield > 1000, 4, 1)))
)
